SELECT document_number, account, posting_date, upper(document_type) AS document_type, j.document_type AS raw_value
FROM gl_journal j
