-- uses: recon_deposits, recon_bank
SELECT rank() OVER (ORDER BY magnitude DESC) AS exception_rank, *
FROM (
    SELECT 'BANK' AS recon, posting_date, account, reference AS item, line_id, document_number, status, variance,
        abs(variance) AS magnitude
    FROM recon_bank
    UNION ALL
    SELECT 'DEPOSITS', posting_date, NULL, transaction_code, NULL, NULL, status, variance,
        (abs(variance_dr) + abs(variance_cr))::DECIMAL(28, 2)
    FROM recon_deposits
)
WHERE status <> 'MATCHED'
