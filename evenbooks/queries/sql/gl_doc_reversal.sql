-- uses: labelled_journal
SELECT document_number, upper(document_type) AS document_type, account, posting_date, transaction_code, amount,
    if(reverses, 'Yes', 'No') AS is_reversal, is_deposit_reversal
FROM labelled_journal
WHERE reason IS NULL
