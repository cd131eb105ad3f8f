-- uses: silver_gl
WITH counts AS (
    SELECT column_name, upper(rtrim(value, ' ')) AS column_value, count(*) AS row_count
    FROM (SELECT COLUMNS(*)::VARCHAR, coalesce(amount_dr, amount_cr)::VARCHAR AS amount FROM silver_gl)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), rules(check_name, column_name, wanted) AS (
    VALUES ('null', 'company_code', NULL), ('null', 'document_number', NULL), ('null', 'document_type', NULL),
        ('null', 'posting_date', NULL), ('null', 'amount', NULL), ('null', 'local_currency', NULL),
        ('length', 'account', 7), ('length', 'reference_key_3', 16), ('length', 'clearing_document', 10),
        ('length', 'profit_center', 3), ('length', 'cost_center', 3),
        ('too_old', 'document_date', NULL), ('future', 'document_date', NULL), ('currency', 'local_currency', NULL)
)
SELECT check_name, column_name, NULL::VARCHAR AS column_value,
    coalesce(sum(counts.row_count) FILTER (
        CASE check_name WHEN 'null' THEN counts.column_value IS NULL
            WHEN 'length' THEN length(counts.column_value) IS DISTINCT FROM wanted
            WHEN 'too_old' THEN counts.column_value < '2020-01-01'
            WHEN 'future' THEN counts.column_value > '2025-12-31'
            ELSE counts.column_value <> 'XTS'
        END
    ), 0)::BIGINT AS row_count
FROM rules LEFT JOIN counts USING (column_name)
GROUP BY check_name, column_name
UNION ALL
SELECT 'values', * FROM counts
WHERE column_name IN (
    'cleared_open_items_symbol', 'document_type', 'clearing_document',
    'profit_center', 'cost_center', 'transaction_code'
)
UNION ALL
SELECT 'repeated', * FROM counts
WHERE column_name IN ('account', 'document_number', 'reference_key_3', 'tax_code') AND row_count > 1
UNION ALL
SELECT 'pairs', 'document_type', rtrim(document_type, ' ') || '=' || document_type_description AS pair, count(*)
FROM silver_gl
GROUP BY pair
