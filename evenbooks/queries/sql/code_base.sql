-- uses: movements
SELECT DISTINCT transaction_code, left(transaction_code, -1) AS transaction_base_code FROM movements
