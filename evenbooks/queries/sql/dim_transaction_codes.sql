-- uses: code_presence
SELECT transaction_code, left(transaction_code, -1) AS transaction_base_code, normal_or_reversal, source_system,
    true AS is_active, TIMESTAMP '2025-12-31 12:00:00' AS date_created
FROM code_presence
