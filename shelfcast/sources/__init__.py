"""Readers and writers for Parquet, CSV, the catalog and the shared scratch folder."""
