"""Sources and sinks: typed Parquet tables, the change feed, the reply log, JDBC."""
