"""Readers and writers: Parquet tables, header CSV files, text logs, GeoJSON."""
