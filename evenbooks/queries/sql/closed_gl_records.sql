-- uses: gl_records
SELECT record.* FROM gl_records WHERE reason IS NULL AND was_current_at_close
