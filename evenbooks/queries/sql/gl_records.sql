-- uses: export_fields
-- Every ledger record of the archive, typed, with the reason for rejecting it if there is one.
SELECT * EXCLUDE (f, days),
    {
        cleared_open_items_symbol: f[1], company_code: f[2], account: f[3], document_number: f[4],
        document_type: f[5], document_date: days[1], posting_date: days[2], reference_key_3: f[8],
        amount_in_local_currency: f[9], local_currency: f[10], tax_code: f[11], clearing_document: f[12],
        je_text: f[13], profit_center: f[14], cost_center: f[15], transaction_code: f[16]
    } AS record,
    CASE WHEN len(f) IS DISTINCT FROM 16 THEN 'shape'
        WHEN list_count(days) < list_count(f[6:7]) THEN 'date'
        WHEN list_bool_or(list_transform(
            [50, 20, 20, 50, 10, 10, 10, 50, 30, 10, 10, 30, 300, 10, 10, 50], lambda width, i: length(f[i]) > width
        )) THEN 'width'
    END AS reason
FROM (
    SELECT *,
        list_transform(f[6:7], lambda d: if(regexp_full_match(d, '\d{4}-\d\d-\d\d'), try_cast(d AS DATE), NULL))
            AS days
    FROM export_fields
    WHERE layout = 'GL'
)
