"""Readers: Parquet tables, CSV files, delivered line tables and catalog tables."""

from farebox.sources.records import read_records
from farebox.sources.tables import read_table, table_path

__all__ = ["read_records", "read_table", "table_path"]
