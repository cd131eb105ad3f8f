SELECT posting_id, updated_at,
    lag(transaction_posting_date) OVER versions AS date_before, transaction_posting_date AS date_after,
    lag(transaction_amount) OVER versions AS amount_before, transaction_amount AS amount_after,
    coalesce(amount_after, 0)::DECIMAL(27, 2) - coalesce(amount_before, 0) AS amount_change
FROM sl_postings
WINDOW versions AS (PARTITION BY posting_id ORDER BY updated_at)
QUALIFY row_number() OVER versions > 1
    AND (date_before IS DISTINCT FROM date_after OR amount_before IS DISTINCT FROM amount_after)
