SELECT *,
    if(rtrim(transaction_category, ' ') = '0', transaction_total_amount, NULL) AS sl_amount_dr,
    if(rtrim(transaction_category, ' ') = '1', transaction_total_amount, NULL) AS sl_amount_cr
FROM sl_aggregates
