SELECT 'length' AS check_name, 'account' AS column_name, * FROM gl_journal
WHERE account IS NULL OR length(rtrim(account, ' ')) <> 7
