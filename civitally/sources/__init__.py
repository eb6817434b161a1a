"""Data sources and sinks: Parquet, JSON, CSV, bulk-load text and relational databases."""
