SELECT line_id, statement_id, line_no, account,
    CASE WHEN previous_no IS NULL THEN if(line_no > 1, 'GAP', NULL)
        WHEN line_no = previous_no THEN 'REPEATED' WHEN line_no > previous_no + 1 THEN 'GAP'
        WHEN difference IS NULL THEN 'UNKNOWN' WHEN difference <> 0 THEN 'BALANCE'
    END AS problem,
    difference
FROM (
    SELECT *, lag(line_no) OVER in_order AS previous_no,
        balance::DECIMAL(26, 2) - lag(balance) OVER in_order - amount AS difference
    FROM statement_lines
    WINDOW in_order AS (PARTITION BY statement_id ORDER BY line_no, line_id)
)
WHERE problem IS NOT NULL
