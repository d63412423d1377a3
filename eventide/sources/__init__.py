"""Readers and parsers: raw records in, typed rows and a quarantine out."""

from eventide.sources.tables import Parsed, read_table

__all__ = ["Parsed", "read_table"]
