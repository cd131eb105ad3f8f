-- uses: parsed_journal, silver_sl
SELECT * REPLACE (coalesce(amount_dr, 0) AS amount_dr, coalesce(amount_cr, 0) AS amount_cr),
    amount_dr IS NULL AND amount_cr IS NULL AS had_no_amount
FROM (
    SELECT 'GL' AS source_system, posting_date, transaction_code, account, amount_dr, amount_cr
    FROM parsed_journal WHERE reason IS NULL
    UNION ALL
    SELECT 'SL', transaction_posting_date, transaction_type_code, NULL, sl_amount_dr, sl_amount_cr FROM silver_sl
)
