"""Schemas, readers and writers for accident tables, CSV exports and event topics."""

from crashlens.sources.schemas import (
    ACCIDENT_COLUMNS,
    ACCIDENT_SCHEMA,
    CSV_LINES_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_HEADER,
    FEED_SCHEMA,
)
from crashlens.sources.tables import read_accidents, read_csv_lines, read_feed, table_path

__all__ = [
    "ACCIDENT_COLUMNS",
    "ACCIDENT_SCHEMA",
    "CSV_LINES_SCHEMA",
    "EXPORT_COLUMNS",
    "EXPORT_HEADER",
    "FEED_SCHEMA",
    "read_accidents",
    "read_csv_lines",
    "read_feed",
    "table_path",
]
