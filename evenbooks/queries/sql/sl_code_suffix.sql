SELECT * REPLACE (
        transaction_type_code || coalesce(regexp_extract(transaction_reversal_flag, '^([01]) *$', 1), '')
            AS transaction_type_code
    ),
    transaction_type_code AS raw_value
FROM sl_aggregates
