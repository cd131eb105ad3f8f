SELECT * FROM gl_journal
WHERE COLUMNS(['company_code', 'document_number', 'document_type', 'posting_date', 'account']) IS NOT NULL
