"""Reading the hotel and shop tables and writing job outputs."""

from lodgemart.sources.tables import conform, read_source, read_table, read_tables
from lodgemart.sources.sinks import append_batch, write_snapshot

__all__ = ["conform", "read_source", "read_table", "read_tables", "append_batch",
           "write_snapshot"]
