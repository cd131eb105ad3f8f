-- uses: earlier = recon_at_close, later = recon_of_current_files
SELECT posting_date, transaction_code,
    CASE WHEN earlier.status IS NULL THEN 'ADDED' WHEN later.status IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
        AS change_type,
    earlier.status AS status_before, later.status AS status_after,
    earlier.variance AS variance_before, later.variance AS variance_after
FROM earlier FULL JOIN later USING (posting_date, transaction_code)
WHERE posting_date < '2025-12-01' AND earlier IS DISTINCT FROM later
