"""Readers and writers: Parquet input tables, JSON Lines text (plain or gzip), HTTP."""
from spark_enrich.sources.tables import read_table

__all__ = ["read_table"]
