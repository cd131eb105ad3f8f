-- uses: recon_deposits
SELECT a.posting_date, a.transaction_code, a.status, a.variance_dr, a.variance_cr,
    min(b.posting_date) AS offset_date, min(b.posting_date - a.posting_date)::INTEGER AS days_later
FROM recon_deposits a
JOIN recon_deposits b ON a.transaction_code = b.transaction_code AND b.posting_date - a.posting_date BETWEEN 1 AND 5
    AND a.variance_dr = -b.variance_dr AND a.variance_cr = -b.variance_cr
WHERE a.variance_dr <> 0 OR a.variance_cr <> 0
GROUP BY ALL
