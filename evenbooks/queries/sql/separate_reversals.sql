SELECT *,
    CASE rtrim(transaction_reversal_flag, ' ') WHEN '0' THEN 'normal' WHEN '1' THEN 'reversal' ELSE 'invalid' END
        AS reversal_class
FROM sl_aggregates
