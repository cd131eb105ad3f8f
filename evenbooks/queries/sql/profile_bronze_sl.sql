-- uses: subledger_rule_results
SELECT check_name, column_name, NULL::VARCHAR AS column_value, count(*) FILTER (fails) AS row_count
FROM subledger_rule_results
WHERE check_name <> 'domain'
GROUP BY check_name, column_name
UNION ALL
SELECT 'values', 'transaction_type_code', upper(rtrim(transaction_type_code, ' ')) AS code, count(*)
FROM sl_aggregates
GROUP BY code
