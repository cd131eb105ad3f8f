SELECT DISTINCT upper(rtrim(transaction_code, ' ')) AS transaction_code FROM gl_journal
