"""Readers for the study tables and their delimited-text exports."""

from casebook.sources.tables import read_table

__all__ = ["read_table"]
