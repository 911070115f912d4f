"""Table schemas, schema-checked readers and result writers."""

from marketlens.sources.schemas import SCHEMAS, GAME_TABLES, PROPERTY_TABLES
from marketlens.sources.tables import SchemaMismatch, read_table, read_tables, table_path

__all__ = [
    "SCHEMAS",
    "GAME_TABLES",
    "PROPERTY_TABLES",
    "SchemaMismatch",
    "read_table",
    "read_tables",
    "table_path",
]
