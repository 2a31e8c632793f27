"""Sources and sinks: stored tables, the versioned store, the paged feed and SQL imports."""

from vacanteflow.sources.tables import read_table, read_tables
from vacanteflow.sources.store import TableStore

__all__ = ["read_table", "read_tables", "TableStore"]
