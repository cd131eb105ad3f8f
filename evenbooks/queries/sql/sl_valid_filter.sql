SELECT * FROM sl_aggregates
WHERE transaction_type_code IS NOT NULL AND transaction_posting_date BETWEEN '2020-01-02' AND '2025-12-31'
