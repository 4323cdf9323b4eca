"""Readers and writers: Parquet tables, landed CSV files, message topics, JDBC."""
