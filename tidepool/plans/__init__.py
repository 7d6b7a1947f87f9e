"""Complete jobs, one function of (spark, table_folder) each, with DuckDB reference SQL."""
