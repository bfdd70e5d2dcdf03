"""Readers and writers for Parquet tables, CSV deliveries and write-once output directories."""
