-- uses: movements
WITH used AS (
    SELECT DISTINCT posting_date > '2025-06-30' AS is_second, source_system, transaction_code, deposit_reversal
    FROM movements
), loads AS (
    SELECT is_second, transaction_code, coalesce(g.deposit_reversal, s.deposit_reversal) AS normal_or_reversal,
        if(g.source_system <> s.source_system, 'Both', coalesce(g.source_system, s.source_system)) AS sources
    FROM (FROM used WHERE source_system = 'GL') g
    FULL JOIN (FROM used WHERE source_system = 'SL') s USING (is_second, transaction_code)
)
SELECT transaction_code, left(transaction_code, -1) AS transaction_base_code, normal_or_reversal,
    last(sources ORDER BY is_second) AS source_system, bool_or(is_second) AS is_active,
    if(bool_and(is_second), TIMESTAMP '2025-12-31 12:00:00', TIMESTAMP '2025-06-30 12:00:00') AS date_created
FROM loads
GROUP BY ALL
