"""Typed reads of source tables and writes to relational targets."""

from replika.sources.lake import LakeSources, SourceMissing, read_table, scan_table
from replika.sources.jdbc import jdbc_bulk_write, jdbc_scan

__all__ = [
    "LakeSources",
    "SourceMissing",
    "read_table",
    "scan_table",
    "jdbc_scan",
    "jdbc_bulk_write",
]
