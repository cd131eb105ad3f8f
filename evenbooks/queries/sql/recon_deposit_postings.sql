-- uses: ledger_lines, silver_postings
WITH g AS (
    SELECT transaction_code, nullif(upper(trim(reference_key_3, ' ')), '') AS reference,
        count(*) AS n, min(posting_date) AS day, sum(amount_dr) AS dr, sum(amount_cr) AS cr
    FROM ledger_lines
    WHERE EXISTS (FROM deposit_prefixes WHERE starts_with(transaction_code, prefix))
    GROUP BY ALL
), s AS (
    SELECT transaction_code, reference, count(*) AS n, min(posting_date) AS day, sum(dr) AS dr, sum(cr) AS cr
    FROM silver_postings
    GROUP BY ALL
)
SELECT coalesce(g.transaction_code, s.transaction_code) AS transaction_code,
    coalesce(g.reference, s.reference) AS reference,
    coalesce(g.n, 0) AS gl_rows, coalesce(s.n, 0) AS sl_rows, g.day AS gl_date, s.day AS sl_date,
    (coalesce(s.dr, 0) - coalesce(g.dr, 0))::DECIMAL(28, 2) AS variance_dr,
    (coalesce(s.cr, 0) - coalesce(g.cr, 0))::DECIMAL(28, 2) AS variance_cr,
    CASE WHEN coalesce(g.reference, s.reference) IS NULL THEN 'NO REFERENCE'
        WHEN g.n IS NULL THEN 'SL ONLY' WHEN s.n IS NULL THEN 'GL ONLY'
        WHEN variance_dr <> 0 OR variance_cr <> 0 THEN 'VARIANCE'
        WHEN g.day <> s.day THEN 'TIMING' ELSE 'MATCHED'
    END AS status
FROM g FULL JOIN s ON g.transaction_code = s.transaction_code AND g.reference IS NOT DISTINCT FROM s.reference
