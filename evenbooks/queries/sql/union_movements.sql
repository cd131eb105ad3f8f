-- uses: align_movements, silver_sl
SELECT * FROM align_movements
UNION ALL BY NAME
SELECT transaction_posting_date AS posting_date, transaction_type_code AS sl_transaction_code,
    sl_amount_dr, sl_amount_cr, transaction_reversal_flag AS sl_deposit_reversal, 'SL' AS source_system
FROM silver_sl
