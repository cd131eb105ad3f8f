-- uses: gl_rule_violations
SELECT * REPLACE ('contains' AS check_name) FROM gl_rule_violations v WHERE v.check_name = 'quote'
