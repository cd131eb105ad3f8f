-- uses: gl_bank_lines
WITH statement AS (
    SELECT nullif(upper(trim(account, ' ')), '') AS account, posting_date,
        nullif(upper(trim(reference, ' ')), '') AS reference, amount, line_id
    FROM statement_lines
    WHERE trim(account, ' ') <> '' AND posting_date IS NOT NULL AND amount IS NOT NULL
), first_pass AS (
    SELECT account, posting_date, reference, line_id, document_number,
        s.amount AS statement_amount, g.amount AS gl_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY account, posting_date, reference, amount ORDER BY line_id) AS n
        FROM statement
    ) s FULL JOIN (
        SELECT *,
            row_number() OVER (PARTITION BY account, posting_date, reference, amount ORDER BY document_number) AS n
        FROM gl_bank_lines
    ) g USING (account, posting_date, reference, amount, n)
), second_pass AS (
    SELECT account, posting_date, reference, s.line_id, g.document_number, s.statement_amount, g.gl_amount
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY account, posting_date, reference ORDER BY statement_amount, line_id) AS n
        FROM first_pass WHERE gl_amount IS NULL
    ) s FULL JOIN (
        SELECT *,
            row_number() OVER (PARTITION BY account, posting_date, reference ORDER BY gl_amount, document_number) AS n
        FROM first_pass WHERE statement_amount IS NULL
    ) g USING (account, posting_date, reference, n)
)
SELECT *, (coalesce(statement_amount, 0) - coalesce(gl_amount, 0))::DECIMAL(28, 2) AS variance,
    CASE WHEN statement_amount = gl_amount THEN 'MATCHED' WHEN statement_amount <> gl_amount THEN 'VARIANCE'
        WHEN gl_amount IS NULL THEN 'STATEMENT ONLY' ELSE 'GL ONLY'
    END AS status
FROM (FROM first_pass WHERE statement_amount = gl_amount UNION ALL FROM second_pass)
