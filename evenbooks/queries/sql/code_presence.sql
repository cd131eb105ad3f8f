-- uses: join_code_sets
SELECT coalesce(gl_code, sl_code) AS transaction_code, coalesce(gl_label, sl_label) AS normal_or_reversal,
    CASE WHEN gl_code = sl_code THEN 'Both' WHEN sl_code IS NULL THEN 'GL' ELSE 'SL' END AS source_system
FROM join_code_sets
