-- uses: fact_by_base_code
SELECT posting_date, transaction_code,
    coalesce(sum(gl_amount_dr), 0)::DECIMAL(28, 2) AS gl_dr,
    coalesce(sum(gl_amount_cr), 0)::DECIMAL(28, 2) AS gl_cr,
    coalesce(sum(coalesce(gl_amount_dr, 0) + coalesce(gl_amount_cr, 0))
        FILTER (gl_deposit_reversal = 'Reversal'), 0)::DECIMAL(28, 2) AS gl_reversed,
    coalesce(sum(sl_amount_dr), 0)::DECIMAL(28, 2) AS sl_dr,
    coalesce(sum(sl_amount_cr), 0)::DECIMAL(28, 2) AS sl_cr,
    coalesce(sum(sl_reversal_amount), 0)::DECIMAL(28, 2) AS sl_reversed,
    CASE WHEN bool_and(source_system = 'SL') THEN 'SL ONLY' WHEN bool_and(source_system = 'GL') THEN 'GL ONLY'
        WHEN gl_dr = sl_dr AND gl_cr = sl_cr AND gl_reversed = sl_reversed THEN 'MATCHED' ELSE 'VARIANCE'
    END AS status
FROM fact_by_base_code
GROUP BY posting_date, transaction_code
