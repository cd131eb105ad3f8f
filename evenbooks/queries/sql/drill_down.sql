-- uses: movements, recon_deposits
SELECT posting_date, transaction_code, status, variance, source_system, account, amount_dr, amount_cr, deposit_reversal
FROM movements JOIN recon_deposits USING (posting_date, transaction_code)
WHERE status <> 'MATCHED'
