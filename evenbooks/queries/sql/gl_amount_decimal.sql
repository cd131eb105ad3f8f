-- uses: parsed_journal
SELECT document_number, account, posting_date, amount_in_local_currency, amount FROM parsed_journal
