-- uses: parsed_journal, silver_gl, silver_sl, sl_split_dr_cr, movements, recon_deposits
WITH staged(source_system, stage, dr, cr) AS (
    SELECT 'GL', 'bronze', amount_dr, amount_cr FROM parsed_journal
    UNION ALL SELECT 'GL', 'rejected', amount_dr, amount_cr FROM parsed_journal WHERE reason IS NOT NULL
    UNION ALL SELECT 'GL', 'silver', amount_dr, amount_cr FROM silver_gl
    UNION ALL SELECT 'GL', 'out_of_scope', amount_dr, amount_cr FROM silver_gl
        WHERE NOT EXISTS (FROM deposit_prefixes WHERE starts_with(upper(transaction_code), prefix))
    UNION ALL SELECT 'SL', 'bronze', sl_amount_dr, sl_amount_cr FROM sl_split_dr_cr
    UNION ALL SELECT 'SL', 'rejected', sl_amount_dr, sl_amount_cr FROM sl_split_dr_cr
        WHERE transaction_type_code IS NULL
            OR (transaction_posting_date BETWEEN '2020-01-02' AND '2025-12-31') IS NOT TRUE
    UNION ALL SELECT 'SL', 'silver', sl_amount_dr, sl_amount_cr FROM silver_sl
    UNION ALL SELECT source_system, 'fact', amount_dr, amount_cr FROM movements
)
SELECT source_system, stage, count(staged.stage) AS row_count,
    count(staged.stage) FILTER (dr IS NULL AND cr IS NULL) AS no_amount_rows,
    coalesce(sum(dr), 0)::DECIMAL(28, 2) AS total_dr, coalesce(sum(cr), 0)::DECIMAL(28, 2) AS total_cr
FROM (
    SELECT source_system, unnest(['bronze', 'rejected', 'silver', 'out_of_scope', 'fact']) AS stage
    FROM unnest(['GL', 'SL']) sources(source_system)
)
LEFT JOIN staged USING (source_system, stage)
GROUP BY ALL
UNION ALL
SELECT 'GL', 'recon', coalesce(sum(gl_rows), 0)::BIGINT, NULL,
    coalesce(sum(gl_dr), 0)::DECIMAL(28, 2), coalesce(sum(gl_cr), 0)::DECIMAL(28, 2)
FROM recon_deposits
UNION ALL
SELECT 'SL', 'recon', coalesce(sum(sl_rows), 0)::BIGINT, NULL,
    coalesce(sum(sl_dr), 0)::DECIMAL(28, 2), coalesce(sum(sl_cr), 0)::DECIMAL(28, 2)
FROM recon_deposits
