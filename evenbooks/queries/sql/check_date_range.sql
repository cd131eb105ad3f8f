-- uses: gl_rule_violations
SELECT * FROM gl_rule_violations WHERE check_name IN ('too_old', 'future')
