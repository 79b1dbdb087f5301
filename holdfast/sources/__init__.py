"""Schemas, readers and writers: Parquet, CSV, JDBC, keyed tables and sample data."""
