-- How often each folded value occurs in each text column of the raw journal.
SELECT column_name, upper(rtrim(value, ' ')) AS column_value, count(*) AS row_count
FROM (SELECT * EXCLUDE (document_date, posting_date) FROM gl_journal)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
