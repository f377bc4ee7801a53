"""Readers and writers for Parquet, CSV, databases, landing folders and timestamped snapshots."""
