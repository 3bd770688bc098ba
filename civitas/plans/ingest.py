"""Batch load of the export CSV files into the training sets.

The export files arrive as lines (``export_lines``: file name, line number, raw bytes).
Parsing, cleaning and both training sets are one lazy plan per output; the parsed rows
play the part of the raw ticket table.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans import cleaning as C
from civitas.session import checkpoint_root
from civitas.sources import exports as E
from civitas.sources import tables

log = logging.getLogger(__name__)

LINES_TABLE = "export_lines"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, LINES_TABLE)


def as_raw_tickets(parsed: DataFrame) -> DataFrame:
    """Parsed export rows in the shape of the raw ticket table."""
    return parsed.withColumnRenamed("file_name", "source_file").drop("line_no")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept data line of every export file, columns aligned by header name."""
    lines = read_lines(spark, data_dir)
    E.check_loadable(lines)
    return E.parse_export_lines(lines)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept data rows per export file and in total (file_name null)."""
    return E.ingest_counts(read_lines(spark, data_dir))


def log_ingest(lines: DataFrame, parsed: DataFrame) -> None:
    """One log line per export file, in order, and one for the total; read partition by partition."""
    total = 0
    for row in E.ingest_counts(lines, parsed).where(F.col("file_name").isNotNull()).orderBy("file_name").toLocalIterator():
        log.info("  read %s (%d rows)", row["file_name"], row["rows"])
        total += row["rows"]
    log.info("  total loaded: %d rows", total)


def preprocess_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export files and write both training sets as new versions; returns the
    bottleneck training rows."""
    lines = read_lines(spark, data_dir)
    E.check_loadable(lines)
    parsed = E.parse_export_lines(lines)
    log_ingest(lines, parsed)
    return write_sets(spark, parsed, out_dir)[0]


def write_sets(spark: SparkSession, parsed: DataFrame, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the bottleneck and the resolution training set of parsed export rows; one cleaning pass feeds both."""
    base = C.cleaned_base(as_raw_tickets(parsed)).persist(StorageLevel.MEMORY_AND_DISK)
    written = C.write_bottleneck(spark, C.bottleneck_rows_of(base), out_dir), C.write_resolution(spark, C.resolution_candidates_of(base), out_dir)
    base.unpersist()
    return written


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept data line of the CSV files in a folder, columns aligned by header name."""
    return E.parse_export_lines(E.read_export_folder(spark, folder))


def training_sets(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both training sets of a folder of CSV files, as written; each file is decoded as UTF-8 or Latin-1 as a whole."""
    checkpoint_root(spark)
    # Numbered once, the lines serve the choice of encoding, the log and the rows.
    lines = E.read_export_folder(spark, folder).checkpoint()
    parsed = E.parse_export_lines(E.decoded_by_file(lines))
    log_ingest(lines, parsed)
    return write_sets(spark, parsed, out_dir)
