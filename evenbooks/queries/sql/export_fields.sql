-- Every record line of the archive cut into fields, which are null if its quoting is broken.
SELECT * EXCLUDE (separator, field),
    CASE WHEN regexp_full_match(line_text || separator, '(' || field || ')+') THEN list_transform(
        regexp_extract_all(line_text || separator, field, 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) END AS f
FROM (
    SELECT * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text),
        if(layout = 'BANK_C', ';', ',') AS separator,
        '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS field,
        delivered_at = max(delivered_at) OVER series AS is_current,
        delivered_at = max(delivered_at) FILTER (delivered_at < '2025-12-03') OVER series AS was_current_at_close
    FROM export_lines
    WINDOW series AS (PARTITION BY layout, file_month)
)
WHERE line_no <> 1 AND line_text <> ''
