"""Data sources and sinks: Parquet, CSV, zip archives, workbooks and warehouses."""
