-- uses: current_postings
SELECT transaction_posting_date AS posting_date,
    upper(rtrim(transaction_type_code || if(flag IN ('0', '1'), flag, ''), ' ')) AS transaction_code,
    nullif(upper(trim(transaction_reference, ' ')), '') AS reference,
    if(category = '0', transaction_amount, NULL) AS dr, if(category = '1', transaction_amount, NULL) AS cr
FROM (
    SELECT *, rtrim(transaction_category, ' ') AS category, rtrim(transaction_reversal_flag, ' ') AS flag
    FROM current_postings
)
WHERE transaction_type_code IS NOT NULL AND transaction_posting_date BETWEEN '2020-01-02' AND '2025-12-31'
