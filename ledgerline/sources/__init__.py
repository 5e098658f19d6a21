"""Readers: Parquet tables, positional CSV files, catalog tables, landed lines."""
