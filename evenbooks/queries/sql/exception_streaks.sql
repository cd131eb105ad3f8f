-- uses: recon_deposits
SELECT transaction_code, min(posting_date) AS first_date, max(posting_date) AS last_date, count(*) AS exception_days,
    sum(variance)::DECIMAL(28, 2) AS variance,
    sum(abs(variance_dr) + abs(variance_cr))::DECIMAL(28, 2) AS gross_variance,
    next_match IS NULL AS is_open
FROM (
    SELECT *,
        min(posting_date) FILTER (status = 'MATCHED') OVER (PARTITION BY transaction_code ORDER BY posting_date DESC)
            AS next_match
    FROM recon_deposits
)
WHERE status <> 'MATCHED'
GROUP BY transaction_code, next_match
