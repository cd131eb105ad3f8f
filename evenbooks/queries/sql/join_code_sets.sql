-- uses: movements
SELECT *
FROM (SELECT DISTINCT transaction_code, deposit_reversal FROM movements WHERE source_system = 'GL') g(gl_code, gl_label)
FULL JOIN (SELECT DISTINCT transaction_code, deposit_reversal FROM movements WHERE source_system = 'SL')
    s(sl_code, sl_label) ON gl_code = sl_code
