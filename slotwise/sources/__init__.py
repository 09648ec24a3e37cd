"""I/O for Parquet and CSV files, deliveries, scratch tables and the store."""
