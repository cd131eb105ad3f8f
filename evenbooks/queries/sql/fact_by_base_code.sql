-- uses: movements, sl_balance_check
SELECT posting_date, left(transaction_code, -1) AS transaction_code, source_system,
    amount_dr AS gl_amount_dr, amount_cr AS gl_amount_cr, deposit_reversal AS gl_deposit_reversal
FROM movements
WHERE source_system = 'GL'
UNION ALL BY NAME
SELECT transaction_posting_date AS posting_date, transaction_code, 'SL' AS source_system,
    total_amount_dr AS sl_amount_dr, total_amount_cr AS sl_amount_cr,
    reversal_flag_0 AS sl_not_reversal_amount, reversal_flag_1 AS sl_reversal_amount
FROM sl_balance_check
