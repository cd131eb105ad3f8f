-- uses: fact_deposits_movement, summary_bank_daily
WITH calendar AS (
    SELECT recon, account,
        unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT 'BANK' AS recon, account FROM gl_accounts WHERE account_kind = 'bank'
        UNION ALL SELECT 'DEPOSITS', NULL)
), counts(account, day, ledger, source) AS (
    SELECT account, posting_date, gl_rows, statement_rows FROM summary_bank_daily
    UNION ALL
    SELECT NULL, posting_date, count(*) FILTER (source_system = 'GL'), count(*) FILTER (source_system = 'SL')
    FROM fact_deposits_movement
    GROUP BY posting_date
)
SELECT calendar.*, coalesce(ledger, 0) AS gl_rows, coalesce(source, 0) AS source_rows,
    CASE WHEN ledger > 0 AND source > 0 THEN 'BOTH' WHEN ledger > 0 THEN 'GL ONLY'
        WHEN source > 0 THEN 'SOURCE ONLY' ELSE 'EMPTY'
    END AS status,
    max(calendar_date) FILTER (source > 0) OVER (PARTITION BY calendar.account ORDER BY calendar_date)
        AS last_source_date
FROM calendar LEFT JOIN counts ON counts.account IS NOT DISTINCT FROM calendar.account AND day = calendar_date
