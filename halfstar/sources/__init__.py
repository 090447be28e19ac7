"""Readers for rating data: Parquet tables, delimited text files and zip archives."""
