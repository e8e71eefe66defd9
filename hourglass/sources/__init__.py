"""Readers of the source tables: Parquet extracts and relational databases."""
