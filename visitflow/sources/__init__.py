"""Readers for the landing folder and for the tables that describe it."""

from visitflow.sources.tables import (
    read_booking_rows,
    read_daily_counts,
    read_file_ledger,
    read_landing_files,
    read_table,
)

__all__ = [
    "read_booking_rows",
    "read_daily_counts",
    "read_file_ledger",
    "read_landing_files",
    "read_table",
]
