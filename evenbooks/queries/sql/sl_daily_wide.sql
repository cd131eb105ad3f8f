SELECT transaction_posting_date, upper(rtrim(transaction_type_code, ' ')) AS transaction_code,
    if(bool_or(category = '0'), sum(amount) FILTER (category = '0'), 0)::DECIMAL(28, 2) AS total_amount_dr,
    if(bool_or(category = '1'), sum(amount) FILTER (category = '1'), 0)::DECIMAL(28, 2) AS total_amount_cr,
    if(bool_or(flag = '0'), sum(amount) FILTER (flag = '0'), 0)::DECIMAL(28, 2) AS reversal_flag_0,
    if(bool_or(flag = '1'), sum(amount) FILTER (flag = '1'), 0)::DECIMAL(28, 2) AS reversal_flag_1
FROM (
    SELECT *, rtrim(transaction_category, ' ') AS category, rtrim(transaction_reversal_flag, ' ') AS flag,
        transaction_total_amount AS amount
    FROM sl_aggregates
)
GROUP BY ALL
