"""Readers and writers: Parquet input tables, raw log files and TSV."""
