"""Readers and writers: Parquet tables, landed pages, text CSV and run snapshots."""
