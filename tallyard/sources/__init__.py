"""Readers: stored Parquet tables, CSV feed deliveries and relational tables."""
