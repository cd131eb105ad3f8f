-- uses: parsed_journal
SELECT document_number, account, posting_date, amount_in_local_currency, amount, amount_dr, amount_cr
FROM parsed_journal
