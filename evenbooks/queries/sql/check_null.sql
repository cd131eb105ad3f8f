-- uses: gl_rule_violations
SELECT * FROM gl_rule_violations WHERE check_name = 'null' AND column_name = 'document_number'
