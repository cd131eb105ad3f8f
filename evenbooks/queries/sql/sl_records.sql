-- uses: export_fields
-- Every subledger record of the archive, typed, with the reason for rejecting it if there is one.
SELECT * EXCLUDE (f, day, amount),
    {
        transaction_posting_date: day, transaction_type_code: f[2], transaction_category: f[3],
        transaction_reversal_flag: f[4], transaction_total_amount: amount
    } AS record,
    CASE WHEN len(f) IS DISTINCT FROM 5 THEN 'shape'
        WHEN day IS NULL AND f[1] IS NOT NULL THEN 'date'
        WHEN amount IS NULL AND f[5] IS NOT NULL THEN 'amount'
        WHEN length(f[2]) > 100 OR length(f[3]) > 5 OR length(f[4]) > 5 THEN 'width'
    END AS reason
FROM (
    SELECT *, if(regexp_full_match(f[1], '\d{4}-\d\d-\d\d'), try_cast(f[1] AS DATE), NULL) AS day,
        if(regexp_full_match(f[5], ' *[+-]?(\d+\.?\d*|\.\d+) *'), try_cast(f[5] AS DECIMAL(18, 2)), NULL) AS amount
    FROM export_fields
    WHERE layout = 'SL'
)
