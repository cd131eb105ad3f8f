-- uses: ledger_lines
SELECT account, posting_date, nullif(upper(trim(reference_key_3, ' ')), '') AS reference, amount, document_number
FROM ledger_lines
WHERE account IN (SELECT account FROM gl_accounts WHERE account_kind = 'bank')
