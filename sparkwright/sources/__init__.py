"""Readers for the library's input tables, each with an explicit schema."""

from sparkwright.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
