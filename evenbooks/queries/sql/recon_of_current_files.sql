-- uses: gl_journal = current_gl_records, sl_aggregates = current_sl_records, recon_deposits
SELECT * FROM recon_deposits
