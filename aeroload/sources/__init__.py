"""Readers and writers: Parquet and JSON files, JDBC tables, the REST fetch and the warehouse store."""
