-- uses: movements, dim_transaction_codes
SELECT 'gold.fact_deposits_movement' AS table_name, source_system,
    count(*) AS row_count, count(DISTINCT transaction_code) AS codes,
    coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
    coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr
FROM movements
GROUP BY source_system
UNION ALL
SELECT 'gold.dim_transaction_codes', source_system, count(*), count(DISTINCT transaction_code), NULL, NULL
FROM dim_transaction_codes
GROUP BY source_system
