-- uses: gl_journal = closed_gl_records, sl_aggregates = closed_sl_records, recon_deposits
SELECT * FROM recon_deposits
