"""Readers and writers: Parquet tables, CSV exports, text extracts and relational databases."""
