"""Readers and cleaning rules for the landed tables."""

from marketlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
