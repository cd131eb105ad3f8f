-- uses: recon_bank
SELECT m.account, posting_month,
    coalesce(sum(statement_amount), 0)::DECIMAL(28, 2) AS statement_total,
    coalesce(sum(gl_amount), 0)::DECIMAL(28, 2) AS gl_total,
    coalesce(sum(gl_amount) FILTER (status = 'GL ONLY' AND gl_amount > 0), 0)::DECIMAL(28, 2) AS receipts_in_transit,
    coalesce(sum(gl_amount) FILTER (status = 'GL ONLY' AND gl_amount < 0), 0)::DECIMAL(28, 2) AS payments_outstanding,
    coalesce(sum(statement_amount) FILTER (status = 'STATEMENT ONLY'), 0)::DECIMAL(28, 2) AS unbooked_items,
    coalesce(sum(variance) FILTER (status = 'VARIANCE'), 0)::DECIMAL(28, 2) AS pair_variance
FROM (SELECT DISTINCT account, date_trunc('month', posting_date)::DATE AS posting_month FROM recon_bank) m
JOIN recon_bank r ON r.account = m.account AND r.posting_date <= last_day(posting_month)
GROUP BY ALL
