-- uses: movements
SELECT *, (sl_dr - gl_dr)::DECIMAL(28, 2) AS variance_dr, (sl_cr - gl_cr)::DECIMAL(28, 2) AS variance_cr,
    (variance_dr - variance_cr)::DECIMAL(28, 2) AS variance,
    CASE WHEN gl_rows = 0 THEN 'SL ONLY' WHEN sl_rows = 0 THEN 'GL ONLY'
        WHEN variance_dr = 0 AND variance_cr = 0 THEN 'MATCHED' ELSE 'VARIANCE'
    END AS status
FROM (
    SELECT posting_date, transaction_code,
        count(*) FILTER (source_system = 'GL') AS gl_rows, count(*) FILTER (source_system = 'SL') AS sl_rows,
        coalesce(sum(amount_dr) FILTER (source_system = 'GL'), 0)::DECIMAL(28, 2) AS gl_dr,
        coalesce(sum(amount_cr) FILTER (source_system = 'GL'), 0)::DECIMAL(28, 2) AS gl_cr,
        coalesce(sum(amount_dr) FILTER (source_system = 'SL'), 0)::DECIMAL(28, 2) AS sl_dr,
        coalesce(sum(amount_cr) FILTER (source_system = 'SL'), 0)::DECIMAL(28, 2) AS sl_cr
    FROM movements
    GROUP BY ALL
)
