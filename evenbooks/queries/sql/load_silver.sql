-- uses: silver_gl, silver_sl
SELECT table_name, date_trunc('month', posting_date)::DATE AS posting_month, count(*) AS row_count,
    count(*) FILTER (is_deposit_reversal = 'Reversal') AS reversal_rows,
    coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
    coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr
FROM (
    SELECT 'silver.gl_journal' AS table_name, posting_date, is_deposit_reversal, amount_dr, amount_cr FROM silver_gl
    UNION ALL
    SELECT 'silver.sl_aggregates', transaction_posting_date, transaction_reversal_flag, sl_amount_dr, sl_amount_cr
    FROM silver_sl
)
GROUP BY ALL
