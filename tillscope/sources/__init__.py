"""Readers and writers: Parquet tables, CSV exports, reports and upserted tables."""
