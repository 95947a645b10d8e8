"""Structured Streaming jobs over delivered CSV files."""
