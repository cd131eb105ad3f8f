-- uses: parsed_journal
SELECT * EXCLUDE (amount, amount_dr, amount_cr) FROM parsed_journal WHERE reason IS NOT NULL
