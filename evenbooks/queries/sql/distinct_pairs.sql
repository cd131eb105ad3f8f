-- uses: silver_gl
SELECT DISTINCT upper(rtrim(COLUMNS('^document_type'), ' ')) FROM silver_gl
