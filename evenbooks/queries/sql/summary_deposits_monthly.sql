-- uses: summary_deposits_daily
SELECT date_trunc('month', posting_date)::DATE AS posting_month,
    count(*) AS day_count, count(*) FILTER (status = 'MATCHED') AS matched_days,
    sum(COLUMNS('_rows$'))::BIGINT, sum(COLUMNS('_net$|variance$'))::DECIMAL(28, 2),
    if(bool_and(status = 'MATCHED'), 'MATCHED', 'VARIANCE') AS status
FROM summary_deposits_daily
GROUP BY posting_month
