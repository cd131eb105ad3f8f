-- uses: silver_postings, silver_sl
SELECT posting_date, transaction_code,
    count(*) FILTER (is_feed) AS feed_rows, count(*) FILTER (NOT is_feed) AS export_rows,
    coalesce(sum(dr) FILTER (is_feed), 0)::DECIMAL(28, 2) AS feed_dr,
    coalesce(sum(cr) FILTER (is_feed), 0)::DECIMAL(28, 2) AS feed_cr,
    coalesce(sum(dr) FILTER (NOT is_feed), 0)::DECIMAL(28, 2) AS export_dr,
    coalesce(sum(cr) FILTER (NOT is_feed), 0)::DECIMAL(28, 2) AS export_cr,
    CASE WHEN export_rows = 0 THEN 'FEED ONLY' WHEN feed_rows = 0 THEN 'EXPORT ONLY'
        WHEN feed_dr = export_dr AND feed_cr = export_cr THEN 'MATCHED' ELSE 'VARIANCE'
    END AS status
FROM (
    SELECT true AS is_feed, posting_date, transaction_code, dr, cr FROM silver_postings
    UNION ALL
    SELECT false, transaction_posting_date, upper(rtrim(transaction_type_code, ' ')), sl_amount_dr, sl_amount_cr
    FROM silver_sl
)
GROUP BY posting_date, transaction_code
