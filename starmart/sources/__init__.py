"""Readers and writers: Parquet raw tables, CSV exports and stored layer tables."""

from starmart.sources.catalog import list_tables, register_table, store_table
from starmart.sources.csv import csv_scan, write_csv_export
from starmart.sources.tables import RawTables, read_raw
from starmart.sources.versions import read_current, write_version

__all__ = [
    "RawTables",
    "csv_scan",
    "list_tables",
    "read_current",
    "read_raw",
    "register_table",
    "store_table",
    "write_csv_export",
    "write_version",
]
