-- Each posting of the feed in its newest version.
SELECT * FROM sl_postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY updated_at DESC) = 1
