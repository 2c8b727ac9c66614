"""Writers for date-partitioned Parquet tables, data quality tables and spreadsheet-compatible CSV files."""
