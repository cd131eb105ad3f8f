-- uses: labelled_journal
SELECT document_number, account, posting_date, transaction_code, is_deposit_reversal FROM labelled_journal
