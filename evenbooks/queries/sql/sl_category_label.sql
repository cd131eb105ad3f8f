SELECT * REPLACE (MAP {'0': 'Debit', '1': 'Credit'}[rtrim(transaction_category, ' ')] AS transaction_category),
    transaction_category AS raw_value
FROM sl_aggregates
