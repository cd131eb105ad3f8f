-- uses: export_fields
WITH deliveries AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY layout, file_month ORDER BY delivered_at) AS previous
    FROM (SELECT DISTINCT layout, file_month, delivered_at FROM export_lines)
)
SELECT layout, file_month, d.delivered_at, line_text,
    count(*) FILTER (e.delivered_at = previous) AS copies_before,
    count(*) FILTER (e.delivered_at = d.delivered_at) AS copies_after
FROM deliveries d JOIN export_fields e USING (layout, file_month)
WHERE previous IS NOT NULL
GROUP BY ALL
HAVING copies_before <> copies_after
