-- uses: ledger_lines
WITH links AS (
    SELECT document_number, min(regexp_extract(je_text, 'reversal of ([0-9]+)', 1, 'i')) AS original_document
    FROM ledger_lines JOIN document_types USING (document_type)
    WHERE is_reversal AND regexp_matches(je_text, 'reversal of [0-9]', 'i')
    GROUP BY document_number
), left_open AS (
    SELECT reversal
    FROM (SELECT document_number AS reversal, unnest([document_number, original_document]) AS either FROM links)
    JOIN ledger_lines ON document_number = either
    GROUP BY reversal, account
    HAVING sum(amount) <> 0
)
SELECT *,
    CASE WHEN original_document = document_number THEN 'SELF'
        WHEN original_document NOT IN (SELECT document_number FROM ledger_lines) THEN 'NOT FOUND'
        WHEN document_number IN (FROM left_open) THEN 'PARTIAL' ELSE 'FULL'
    END AS status,
    count(*) OVER (PARTITION BY original_document) AS times_cited
FROM links
