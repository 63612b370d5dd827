"""Readers and writers: Parquet tables, CSV folders, the delivery folder, versioned tables."""
