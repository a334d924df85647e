"""Sources and sinks for sales data: extracts, Parquet tables, databases and report files."""
