"""Readers for job sources: Parquet, CSV and other delimited text, JDBC."""

from specrail.sources.readers import (
    read_csv,
    read_jdbc,
    read_source,
    read_table,
)

__all__ = ["read_csv", "read_jdbc", "read_source", "read_table"]
