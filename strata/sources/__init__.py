"""Readers of the raw tables and of the landing CSV files."""

from strata.sources.tables import RawTables, read_raw_tables

__all__ = ["RawTables", "read_raw_tables"]
