-- uses: recon_deposits
SELECT posting_date,
    count(*) FILTER (status = 'MATCHED') AS matched_rows, count(*) FILTER (status = 'VARIANCE') AS variance_rows,
    count(*) FILTER (status = 'GL ONLY') AS gl_only_rows, count(*) FILTER (status = 'SL ONLY') AS sl_only_rows,
    sum(sl_dr - sl_cr)::DECIMAL(28, 2) AS sl_net, sum(gl_dr - gl_cr)::DECIMAL(28, 2) AS gl_net,
    (sl_net - gl_net)::DECIMAL(28, 2) AS variance,
    sum(abs(variance_dr) + abs(variance_cr))::DECIMAL(28, 2) AS gross_variance,
    if(bool_and(status = 'MATCHED'), 'MATCHED', 'VARIANCE') AS status
FROM recon_deposits
GROUP BY posting_date
