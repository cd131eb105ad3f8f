-- uses: ledger_lines
SELECT account,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
    count(*) AS line_count,
    coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
    coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr,
    sum(amount)::DECIMAL(28, 2) AS net, min(posting_date) AS oldest_date
FROM (SELECT *, DATE '2025-12-31' - posting_date AS age FROM ledger_lines)
WHERE coalesce(cleared_open_items_symbol, 'Open') = 'Open' AND clearing_document IS NULL AND age >= 0
GROUP BY ALL
