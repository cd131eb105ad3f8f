-- uses: export_fields
SELECT nullif(upper(trim(f[3], ' ')), '') AS account, nullif(upper(trim(f[4], ' ')), '') AS document_number,
    nullif(upper(trim(f[5], ' ')), '') AS document_type, days[1] AS document_date, days[2] AS posting_date,
    f[9] AS amount_in_local_currency, nullif(upper(trim(f[10], ' ')), '') AS local_currency,
    nullif(upper(trim(f[16], ' ')), '') AS transaction_code
FROM (
    SELECT f, list_transform(f[6:7], lambda d: if(
        regexp_full_match(d, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}|\d{8}'),
        try_strptime(d, ['%Y-%m-%d', '%m/%d/%Y', '%d.%m.%Y', '%Y%m%d'])::DATE,
        NULL
    )) AS days
    FROM export_fields
    WHERE layout = 'GL' AND is_current AND len(f) = 16
)
WHERE local_currency = 'XTS' AND posting_date IS NOT NULL
