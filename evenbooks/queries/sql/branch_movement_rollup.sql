-- uses: enrich_labels
SELECT CASE grouping(posting_month, branch, category)
        WHEN 0 THEN 'CATEGORY' WHEN 1 THEN 'BRANCH' WHEN 3 THEN 'MONTH' ELSE 'ALL'
    END AS total_level,
    posting_month, branch, category, count(*) AS line_count,
    coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
    coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr,
    (total_dr - total_cr)::DECIMAL(28, 2) AS net
FROM (
    SELECT * REPLACE (coalesce(branch, 'UNMAPPED') AS branch), date_trunc('month', posting_date)::DATE AS posting_month
    FROM enrich_labels
    WHERE category IS NOT NULL
)
GROUP BY ROLLUP (posting_month, branch, category)
HAVING line_count > 0
