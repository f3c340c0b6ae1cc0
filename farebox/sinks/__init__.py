"""Writers: partitioned and single-file Parquet, catalog tables, JDBC, append and merge."""
