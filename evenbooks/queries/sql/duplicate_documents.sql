-- uses: ledger_lines
SELECT document_number, min(document_number) OVER alike AS first_document, count(*) OVER alike AS copies,
    len(content) AS line_count, total_dr
FROM (
    SELECT document_number, coalesce(sum(amount_dr), 0)::DECIMAL(28, 2) AS total_dr,
        list_sort(list((posting_date, amount_dr, amount_cr, account,
            upper(rtrim(reference_key_3, ' ')), transaction_code))) AS content
    FROM ledger_lines
    GROUP BY document_number
)
WINDOW alike AS (PARTITION BY content)
QUALIFY copies > 1
