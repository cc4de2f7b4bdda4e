"""Readers and writers: Parquet table exports, CSV exports, text reports."""
