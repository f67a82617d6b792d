"""Reading the donation tables: Parquet tables, CSV files and uploaded CSV bodies."""
