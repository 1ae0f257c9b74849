"""Readers and writers: Parquet tables, Feather files, and plain or zipped CSV."""
