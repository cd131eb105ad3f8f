-- uses: parsed_journal
-- Every raw journal line with all the labels that cleansing derives.
SELECT j.*, t.is_reversal AS reverses, coalesce(t.description, 'N/A') AS document_type_description,
    coalesce(
        list_filter(['Cleared', 'Posted'], lambda word: contains(upper(cleared_open_items_symbol), upper(word)))[1],
        cleared_open_items_symbol,
        'Open'
    ) AS clearing_status,
    if(posting_date > last_day(document_date), 'Yes', 'No') AS is_prior_period_adjustment,
    if(
        EXISTS (FROM deposit_prefixes WHERE starts_with(upper(transaction_code), prefix)),
        MAP {'0': 'Normal', '1': 'Reversal'}[transaction_code[-1]],
        NULL
    ) AS is_deposit_reversal
FROM parsed_journal j
LEFT JOIN document_types t ON t.document_type = upper(rtrim(j.document_type, ' '))
