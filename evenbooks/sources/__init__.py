"""Data sources and sinks: Parquet tables, CSV exports and the table store."""
