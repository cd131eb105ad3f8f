-- uses: parsed_journal
-- The accepted journal lines with their keys folded.
SELECT * REPLACE (
    upper(rtrim(account, ' ')) AS account,
    upper(rtrim(document_number, ' ')) AS document_number,
    upper(rtrim(document_type, ' ')) AS document_type,
    upper(rtrim(transaction_code, ' ')) AS transaction_code,
    coalesce(amount, 0) AS amount
)
FROM parsed_journal
WHERE reason IS NULL
