-- uses: recon_deposits
SELECT *,
    max(posting_date) FILTER (open_dr = 0 AND open_cr = 0) OVER (PARTITION BY transaction_code ORDER BY posting_date)
        AS last_square_date
FROM (
    SELECT posting_date, transaction_code,
        (sum(variance) OVER so_far - variance)::DECIMAL(28, 2) AS opening_variance, variance,
        (sum(variance) OVER so_far)::DECIMAL(28, 2) AS closing_variance,
        (sum(variance_dr) OVER so_far)::DECIMAL(28, 2) AS open_dr,
        (sum(variance_cr) OVER so_far)::DECIMAL(28, 2) AS open_cr
    FROM recon_deposits
    WINDOW so_far AS (PARTITION BY transaction_code ORDER BY posting_date)
)
