"""Sources and sinks: raw extract tables, landed CSV lines and warehouse tables."""
from salesstar.sources.tables import (
    Audit,
    AuditRow,
    new_run_id,
    read_raw,
    read_raw_tables,
    read_table,
    write_table,
    write_tables,
)

__all__ = [
    "Audit", "AuditRow", "new_run_id",
     "read_raw", "read_raw_tables", "read_table",
     "write_table", "write_tables",
]
