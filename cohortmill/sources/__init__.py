"""Sources and sinks for Parquet on any Hadoop-compatible file system and for JDBC tables."""
