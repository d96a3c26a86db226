"""I/O for tables, folders, Parquet footers and persisted state."""
