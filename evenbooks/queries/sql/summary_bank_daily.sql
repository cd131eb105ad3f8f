-- uses: recon_bank
SELECT account, posting_date, count(line_id) AS statement_rows, count(document_number) AS gl_rows,
    count(*) FILTER (status <> 'MATCHED') AS exception_rows,
    coalesce(sum(statement_amount), 0)::DECIMAL(28, 2) AS statement_total,
    coalesce(sum(gl_amount), 0)::DECIMAL(28, 2) AS gl_total,
    (statement_total - gl_total)::DECIMAL(28, 2) AS variance,
    if(exception_rows = 0, 'MATCHED', 'VARIANCE') AS status
FROM recon_bank
GROUP BY account, posting_date
