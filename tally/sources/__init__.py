"""Readers for the ledger's tables and logs, batch and streaming."""

from tally.sources.tables import read_table, table_path
from tally.sources.streams import read_stream

__all__ = ["read_table", "table_path", "read_stream"]
