SELECT * FROM gl_journal WHERE EXISTS (FROM deposit_prefixes WHERE starts_with(upper(transaction_code), prefix))
