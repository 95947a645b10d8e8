"""Readers and writers: Parquet tables, delivered CSV feeds and CSV exports."""
