SELECT * REPLACE (MAP {'0': 'Normal', '1': 'Reversal'}[rtrim(transaction_reversal_flag, ' ')]
        AS transaction_reversal_flag),
    transaction_reversal_flag AS raw_value
FROM sl_aggregates
