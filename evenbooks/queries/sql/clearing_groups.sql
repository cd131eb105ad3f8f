-- uses: ledger_lines
WITH RECURSIVE cleared AS (
    SELECT document_number AS a, upper(rtrim(clearing_document, ' ')) AS b, amount FROM ledger_lines WHERE b <> ''
), links AS (
    SELECT a, b FROM cleared UNION SELECT b, a FROM cleared
), labels(document_number, group_document) USING KEY (document_number) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.group_document)
    FROM labels changed
    JOIN links ON a = changed.document_number
    JOIN recurring.labels known ON known.document_number = b AND changed.group_document < known.group_document
    GROUP BY b
)
SELECT document_number, group_document, count(*) OVER whole AS group_size,
    coalesce(sum(net) OVER whole, 0)::DECIMAL(28, 2) AS group_net, group_net = 0 AS is_settled
FROM labels LEFT JOIN (SELECT a AS document_number, sum(amount) AS net FROM cleared GROUP BY a) USING (document_number)
WINDOW whole AS (PARTITION BY group_document)
