"""Readers and parsers for feeds, saved files, message topics and Parquet datasets."""
