"""Readers and writers: Parquet tables, typed CSV files, raw landing lines and the dataset manifest."""
