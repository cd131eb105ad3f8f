-- uses: ledger_lines
SELECT account, posting_month, account_label, line_count,
    coalesce(sum(total_dr - total_cr) OVER earlier, 0)::DECIMAL(28, 2) AS opening_balance, total_dr, total_cr,
    (opening_balance + total_dr - total_cr)::DECIMAL(28, 2) AS closing_balance
FROM (
    SELECT account, date_trunc('month', posting_date)::DATE AS posting_month, count(*) AS line_count,
        coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
        coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr
    FROM ledger_lines
    GROUP BY ALL
) LEFT JOIN gl_accounts USING (account)
WINDOW earlier AS (PARTITION BY account ORDER BY posting_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
