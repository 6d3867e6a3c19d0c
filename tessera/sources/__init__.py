"""Declared schemas, table scans and sinks."""

from tessera.sources.schemas import SCHEMAS, schema_of
from tessera.sources.tables import load_tables, scan_table, table_path

__all__ = ["SCHEMAS", "schema_of", "load_tables", "scan_table", "table_path"]
