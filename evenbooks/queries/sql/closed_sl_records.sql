-- uses: sl_records
SELECT record.* FROM sl_records WHERE reason IS NULL AND was_current_at_close
