"""Readers and writers for the raw extracts: Parquet tables and CSV files."""
