"""Readers and writers: Parquet tables, raw scan files, feature files and keyed tables."""
