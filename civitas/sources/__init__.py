"""Readers and writers: export CSV lines, Parquet tables, versioned outputs."""

from civitas.sources.exports import (
    EXPORT_COLUMNS,
    EXPORT_LINES_SCHEMA,
    PARSED_SCHEMA,
    check_loadable,
    ingest_counts,
    parse_export_lines,
    read_export_folder,
)
from civitas.sources.tables import latest_version, read_latest, read_or_empty, read_table, write_version

__all__ = [
    "EXPORT_COLUMNS",
    "EXPORT_LINES_SCHEMA",
    "PARSED_SCHEMA",
    "check_loadable",
    "ingest_counts",
    "latest_version",
    "parse_export_lines",
    "read_export_folder",
    "read_latest",
    "read_or_empty",
    "read_table",
    "write_version",
]
