"""Readers with declared schemas and writers for reports and part files."""

from farebox.sources.tables import (
    TAXI_ZONES_SCHEMA,
    TRIP_EXTRACT_SCHEMA,
    TRIP_TABLE_SCHEMA,
    query_trips,
    read_csv,
    read_table,
    read_trip_extract,
    read_trip_table,
    read_zones,
)
from farebox.sources.sinks import compact_parts, latest_version, new_version, write_by_hour, write_parts, write_report
from farebox.sources.workspace import output_folder, shared_dir

__all__ = [
    "TAXI_ZONES_SCHEMA",
    "TRIP_EXTRACT_SCHEMA",
    "TRIP_TABLE_SCHEMA",
    "compact_parts",
    "latest_version",
    "new_version",
    "output_folder",
    "query_trips",
    "read_csv",
    "read_table",
    "read_trip_extract",
    "read_trip_table",
    "read_zones",
    "shared_dir",
    "write_by_hour",
    "write_parts",
    "write_report",
]
