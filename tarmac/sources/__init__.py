"""Readers and writers: Parquet tables, the comma-separated flight feed, model storage."""
