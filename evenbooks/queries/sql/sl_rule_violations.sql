-- uses: subledger_rule_results
SELECT * EXCLUDE (fails) FROM subledger_rule_results WHERE fails
