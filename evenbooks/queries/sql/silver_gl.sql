-- uses: labelled_journal
SELECT clearing_status AS cleared_open_items_symbol, company_code, account, document_number,
    upper(document_type) AS document_type, document_type_description, document_date, posting_date,
    is_prior_period_adjustment, reference_key_3, amount_dr, amount_cr, local_currency, tax_code,
    clearing_document, je_text, profit_center, cost_center, transaction_code, is_deposit_reversal,
    TIMESTAMP '2025-12-31 12:00:00' AS dwh_create_date, 'gl_journal.csv' AS dwh_source_file
FROM labelled_journal
WHERE reason IS NULL
