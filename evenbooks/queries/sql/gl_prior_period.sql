-- uses: labelled_journal
SELECT document_number, account, posting_date, document_date, is_prior_period_adjustment FROM labelled_journal
