-- uses: journal_value_counts
SELECT * FROM journal_value_counts WHERE column_name = 'reference_key_3' AND row_count > 1
