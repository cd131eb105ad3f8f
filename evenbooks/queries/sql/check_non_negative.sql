-- uses: sl_daily_wide
SELECT 'negative' AS check_name, * EXCLUDE (amount)
FROM (
    SELECT unnest(['total_amount_dr', 'total_amount_cr', 'reversal_flag_0', 'reversal_flag_1']) AS column_name, *,
        unnest([total_amount_dr, total_amount_cr, reversal_flag_0, reversal_flag_1]) AS amount
    FROM sl_daily_wide
)
WHERE amount IS NULL OR amount < 0
