"""Readers and writers for Parquet, CSV drop folders, topics, SQL tables and persisted results."""
