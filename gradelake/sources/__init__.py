"""Sources: Parquet tables, landed CSV files and ZIP archives."""
