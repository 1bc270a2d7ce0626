"""Marketplace analytics on Spark, from raw order ingestion to bad-review prediction."""

__version__ = "0.1.0"
