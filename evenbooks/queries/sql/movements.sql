-- uses: fact_deposits_movement
-- Each fact row's own side under common names.
SELECT posting_date, upper(rtrim(coalesce(gl_transaction_code, sl_transaction_code), ' ')) AS transaction_code,
    source_system, gl_account_num AS account,
    coalesce(gl_amount_dr, sl_amount_dr) AS amount_dr, coalesce(gl_amount_cr, sl_amount_cr) AS amount_cr,
    coalesce(gl_deposit_reversal, sl_deposit_reversal) AS deposit_reversal
FROM fact_deposits_movement
