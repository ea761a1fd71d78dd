"""Readers and writers: input tables, the versioned table store, CSV feeds and JDBC."""

from tillroll.sources.tables import TableStore, read_input

__all__ = ["TableStore", "read_input"]
