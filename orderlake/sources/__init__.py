"""Readers and writers for raw exports, CSV files and Parquet tables on any Hadoop-compatible file system."""
