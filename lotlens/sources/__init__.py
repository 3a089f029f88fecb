"""Readers and writers."""

from lotlens.sources.tables import read_table, read_listings, read_listing_batches, register_views, union_batches
from lotlens.sources.csv import write_csv, read_csv, CSV_WRITE_OPTIONS, CSV_READ_OPTIONS
from lotlens.sources.lines import read_extract_lines, read_lines
from lotlens.sources.versions import write_version, latest_version, read_latest

__all__ = [
    "read_table", "read_listings", "read_listing_batches", "register_views", "union_batches", "write_csv", "read_csv",
    "CSV_WRITE_OPTIONS", "CSV_READ_OPTIONS", "read_extract_lines", "read_lines", "write_version",
    "latest_version", "read_latest",
]
