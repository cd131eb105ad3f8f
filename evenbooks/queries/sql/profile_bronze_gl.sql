-- uses: journal_rule_results, journal_value_counts
SELECT check_name, column_name, NULL::VARCHAR AS column_value,
    count(*) FILTER (coalesce(fails, check_name = 'length')) AS row_count
FROM journal_rule_results
GROUP BY check_name, column_name
UNION ALL
SELECT 'values', * FROM journal_value_counts
WHERE column_name IN ('document_type', 'clearing_document', 'profit_center', 'cost_center', 'transaction_code')
UNION ALL
SELECT 'repeated', * FROM journal_value_counts
WHERE column_name IN ('cleared_open_items_symbol', 'account', 'document_number', 'reference_key_3', 'tax_code')
    AND row_count > 1
