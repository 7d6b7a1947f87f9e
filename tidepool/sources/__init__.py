"""Where data comes from: Parquet tables, text/shard/CSV files, generated rows and streams."""
