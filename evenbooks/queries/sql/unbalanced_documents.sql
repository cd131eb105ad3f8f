-- uses: ledger_lines, gl_quarantine
SELECT document_number, min(posting_date) AS posting_date, count(*) AS line_count,
    coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
    coalesce(sum(amount_cr), 0)::DECIMAL(28, 2) AS total_cr,
    sum(amount)::DECIMAL(28, 2) AS imbalance,
    (SELECT count(*) FROM gl_quarantine q WHERE upper(rtrim(q.document_number, ' ')) = l.document_number)
        AS quarantined_lines
FROM ledger_lines l
GROUP BY document_number
HAVING imbalance <> 0
