"""Readers and writers: Parquet tables, raw CSV lines, text catalogue exports, reports."""
