-- uses: reversal_links
WITH RECURSIVE ended AS (
    SELECT document_number, original_document AS root_document, 1 AS depth,
        if(status = 'NOT FOUND', 'DANGLING', 'ROOTED') AS outcome
    FROM reversal_links
    WHERE original_document NOT IN (SELECT document_number FROM reversal_links)
    UNION ALL
    SELECT l.document_number, root_document, depth + 1, outcome
    FROM ended JOIN reversal_links l ON l.original_document = ended.document_number
)
SELECT document_number, root_document, depth, coalesce(outcome, 'LOOP') AS outcome,
    CASE depth % 2 WHEN 1 THEN 'REVERSES' WHEN 0 THEN 'RESTORES' END AS effect
FROM reversal_links LEFT JOIN ended USING (document_number)
