"""Sources and sinks: explicit schemas, table readers and result writers."""

from .schemas import SCHEMAS
from .tables import export_table, load_table, read_table, table_path

__all__ = ["SCHEMAS", "export_table", "load_table", "read_table", "table_path"]
