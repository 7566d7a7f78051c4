"""Ingestion of raw scraper dumps into a partitioned Parquet data lake, and lake maintenance."""
