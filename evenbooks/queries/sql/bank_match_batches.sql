-- uses: recon_bank
SELECT account, posting_date, reference, count(line_id) AS statement_rows, count(document_number) AS gl_rows,
    sum(statement_amount)::DECIMAL(28, 2) AS statement_total, sum(gl_amount)::DECIMAL(28, 2) AS gl_total,
    (statement_total - gl_total)::DECIMAL(28, 2) AS variance,
    if(statement_total = gl_total, 'MATCHED', 'VARIANCE') AS status
FROM recon_bank r
WHERE r.status <> 'MATCHED' AND reference IS NOT NULL
GROUP BY account, posting_date, reference
HAVING statement_rows * gl_rows > 1
