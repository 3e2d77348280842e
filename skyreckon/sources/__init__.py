"""Readers and writers for CSV interchange files, Parquet tables and updatable stored tables."""
