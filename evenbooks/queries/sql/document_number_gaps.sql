SELECT number_range, printf('%010d', number + 1) AS first_missing, printf('%010d', next_number - 1) AS last_missing,
    next_number - number - 1 AS missing_count
FROM (
    SELECT trim(document_number, ' ')[1] AS number_range, try_cast(document_number AS BIGINT) AS number,
        lead(number) OVER (PARTITION BY number_range ORDER BY number) AS next_number
    FROM gl_journal
    WHERE regexp_full_match(document_number, ' *[0-9]{10} *')
)
WHERE missing_count > 0
