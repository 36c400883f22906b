"""Readers for the release tables and writers for snapshots."""

from shipyard.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
