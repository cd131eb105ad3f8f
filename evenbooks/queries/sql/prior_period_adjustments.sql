-- uses: ledger_lines
SELECT account, date_trunc('month', document_date)::DATE AS document_month,
    date_trunc('month', posting_date)::DATE AS posting_month,
    date_diff('month', document_date, posting_date)::INTEGER AS months_late,
    count(*) AS line_count, count(DISTINCT document_number) AS document_count,
    coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
    coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr
FROM ledger_lines
WHERE months_late > 0
GROUP BY ALL
