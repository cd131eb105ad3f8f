-- uses: journal_rule_results
SELECT * EXCLUDE (fails) FROM journal_rule_results WHERE fails
