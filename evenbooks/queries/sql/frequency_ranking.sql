-- uses: journal_value_counts
SELECT *, rank() OVER (PARTITION BY column_name ORDER BY row_count DESC) AS frequency_rank
FROM journal_value_counts
WHERE column_name IN ('account', 'document_number', 'document_type') AND row_count > 1
