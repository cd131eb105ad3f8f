-- uses: fact_deposits_movement
WITH cells AS (
    SELECT 'gl_journal' AS table_name, *
    FROM (UNPIVOT (SELECT * EXCLUDE (document_date, posting_date) FROM gl_journal) ON COLUMNS(*))
    UNION ALL
    SELECT 'sl_aggregates', * FROM (UNPIVOT (SELECT COLUMNS('code|category|flag') FROM sl_aggregates) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_deposits_movement', *
    FROM (UNPIVOT (SELECT COLUMNS('code|num|reversal|system') FROM fact_deposits_movement) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value AS column_value,
    CASE WHEN name IN ('transaction_category', 'transaction_reversal_flag') THEN 5
        WHEN name IN ('document_type', 'local_currency', 'tax_code', 'profit_center', 'cost_center') THEN 10
        WHEN name IN ('company_code', 'account', 'gl_deposit_reversal', 'source_system') THEN 20
        WHEN name IN ('amount_in_local_currency', 'clearing_document') THEN 30
        WHEN name = 'transaction_type_code' THEN 100
        WHEN name = 'je_text' THEN 300
        ELSE 50
    END AS declared_width,
    length(value)::INTEGER AS actual_length, count(*) AS row_count
FROM cells
WHERE actual_length > declared_width
GROUP BY ALL
