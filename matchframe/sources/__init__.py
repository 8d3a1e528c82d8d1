"""Readers and writers: Parquet and CSV tables, delivered result files and stored tables."""
