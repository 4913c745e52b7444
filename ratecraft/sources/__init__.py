"""Table readers, raw-line ingestion, corpus loading and result writers."""

from ratecraft.sources.sinks import write_table
from ratecraft.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table"]
