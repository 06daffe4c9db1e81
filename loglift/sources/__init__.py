"""Sources: line-numbered text, CSV, Parquet tables, JDBC, literal records."""
