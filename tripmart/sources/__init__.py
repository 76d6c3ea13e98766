"""Readers and writers: Parquet tables, CSV files, lakes, reports and JDBC."""
