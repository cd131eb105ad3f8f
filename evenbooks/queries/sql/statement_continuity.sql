SELECT *, lag(statement_id) OVER in_order AS previous_statement_id,
    (opening_balance - lag(closing_balance) OVER in_order)::DECIMAL(28, 2) AS difference,
    CASE WHEN previous_statement_id IS NULL AND account IS NOT NULL AND opening_date IS NOT NULL THEN 'FIRST'
        WHEN difference IS NULL THEN 'UNKNOWN' WHEN difference = 0 THEN 'CONTINUOUS' ELSE 'BREAK' END AS status
FROM (
    SELECT first(upper(trim(account, ' ')) ORDER BY line_no, line_id) FILTER (trim(account, ' ') <> '') AS account,
        statement_id,
        first(posting_date ORDER BY line_no, line_id) FILTER (posting_date IS NOT NULL) AS opening_date,
        first(balance::DECIMAL(27, 2) - amount ORDER BY line_no, line_id) AS opening_balance,
        last(balance ORDER BY line_no, line_id)::DECIMAL(28, 2) AS closing_balance
    FROM statement_lines
    GROUP BY statement_id
)
WINDOW in_order AS (
    PARTITION BY account, CASE WHEN account IS NULL OR opening_date IS NULL THEN statement_id END
    ORDER BY opening_date, statement_id
)
