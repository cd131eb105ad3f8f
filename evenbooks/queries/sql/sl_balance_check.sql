-- uses: sl_daily_wide
SELECT *, if(total_amount_dr = total_amount_cr, 'Yes', 'No') AS is_dr_cr_balanced
FROM sl_daily_wide
WHERE transaction_code IS NOT NULL AND transaction_posting_date BETWEEN '2020-01-01' AND '2025-12-31'
    AND COLUMNS('total_amount|reversal_flag') >= 0
