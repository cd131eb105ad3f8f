-- uses: silver_gl
SELECT posting_date, transaction_code AS gl_transaction_code, account AS gl_account_num,
    amount_dr AS gl_amount_dr, amount_cr AS gl_amount_cr, is_deposit_reversal AS gl_deposit_reversal,
    NULL::VARCHAR AS sl_transaction_code, NULL::DECIMAL(18, 2) AS sl_amount_dr,
    NULL::DECIMAL(18, 2) AS sl_amount_cr, NULL::VARCHAR AS sl_deposit_reversal, 'GL' AS source_system
FROM silver_gl
