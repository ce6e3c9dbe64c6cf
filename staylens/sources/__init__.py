"""Readers and writers: CSV snapshots, bronze loads and layered Parquet tables."""
