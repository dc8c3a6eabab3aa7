"""Readers and writers for Parquet tables, delimited files, JDBC and the shared scratch folder."""
