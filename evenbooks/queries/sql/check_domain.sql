-- uses: gl_rule_violations
SELECT * REPLACE ('domain' AS check_name) FROM gl_rule_violations v WHERE v.check_name = 'currency'
