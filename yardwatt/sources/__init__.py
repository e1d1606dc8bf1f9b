"""Readers and writers: Parquet tables, release CSV files, ZIP archives and job outputs."""
