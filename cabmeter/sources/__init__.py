"""Readers and writers: trip files, the cleaned table, file listings, reports."""

from cabmeter.sources.trips import (
    CleanedTableMissing,
    NoTripFiles,
    conform_raw,
    read_clean,
    read_month,
    read_month_files,
    read_trip_files,
    read_trips,
    trip_file_name,
    write_clean,
)

__all__ = [
    "CleanedTableMissing",
    "NoTripFiles",
    "conform_raw",
    "read_clean",
    "read_month",
    "read_month_files",
    "read_trip_files",
    "read_trips",
    "trip_file_name",
    "write_clean",
]
