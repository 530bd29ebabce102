"""Readers and writers: stored tables, raw release lines, case files, log tables."""

from cohortlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
