"""Declared table schemas, Parquet readers and output locations."""

from salesledger.sources.schemas import SCHEMAS, TABLE_NAMES
from salesledger.sources.tables import SchemaMismatch, Tables, read_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "Tables", "read_table", "table_path"]
