-- uses: labelled_journal
SELECT document_number, account, posting_date, document_type, document_type_description FROM labelled_journal
