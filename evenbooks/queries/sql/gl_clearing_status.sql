-- uses: labelled_journal
SELECT document_number, account, posting_date, clearing_status AS cleared_open_items_symbol,
    j.cleared_open_items_symbol AS raw_value
FROM labelled_journal j
