-- uses: movements = deposit_account_movements, recon_deposits
SELECT * REPLACE (
    if(status = 'VARIANCE' AND abs(variance_dr) <= 0.05 AND abs(variance_cr) <= 0.05, 'MATCHED', status) AS status
)
FROM recon_deposits
