"""Readers of input tables and writers of result tables."""

from tidemark.sources.tables import latest_version, read_latest, read_sample, read_table, repeatable_sample, write_table, write_version

__all__ = ["latest_version", "read_latest", "read_sample", "read_table", "repeatable_sample", "write_table", "write_version"]
