SELECT
    transaction_posting_date,
    transaction_type_code || if(flag IN ('0', '1'), flag, '') AS transaction_type_code,
    MAP {'0': 'Debit', '1': 'Credit'}[category] AS transaction_category,
    MAP {'0': 'Normal', '1': 'Reversal'}[flag] AS transaction_reversal_flag,
    if(category = '0', transaction_total_amount, NULL) AS sl_amount_dr,
    if(category = '1', transaction_total_amount, NULL) AS sl_amount_cr,
    TIMESTAMP '2025-12-31 12:00:00' AS dwh_create_date,
    'sl_aggregates.csv' AS dwh_source_file
FROM (
    SELECT *, rtrim(transaction_category, ' ') AS category, rtrim(transaction_reversal_flag, ' ') AS flag
    FROM sl_aggregates
)
WHERE transaction_type_code IS NOT NULL AND transaction_posting_date BETWEEN '2020-01-02' AND '2025-12-31'
