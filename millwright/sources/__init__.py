"""Schemas, readers and writers: CSV files, Parquet tables, the catalog and scratch space."""
