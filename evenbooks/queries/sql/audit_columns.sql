SELECT *, TIMESTAMP '2025-12-31 12:00:00' AS dwh_create_date, 'sl_aggregates.csv' AS dwh_source_file FROM sl_aggregates
