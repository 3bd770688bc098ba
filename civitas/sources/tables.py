"""Parquet tables: reading by name, empty fallbacks and versioned, atomic writes.

Outputs are written as versions: every run writes a new ``v=<run id>`` folder and readers
take the newest complete one.  A re-run therefore replaces what readers see without deleting
files, and a reader never observes a half-written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civitas.session import run_id

log = logging.getLogger(__name__)

VERSION_PREFIX = "v="


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name, spread over the cluster's cores."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over at least as many partitions as the cluster has cores.

    A Parquet file with one row group is one split, so a small table would otherwise run
    every per-row step in a single task.  A large scan already has more splits than cores
    and is returned unchanged, so it never pays an extra shuffle.  Filters and column
    pruning still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table; a missing source gives an empty table with ``schema``."""
    if not path_exists(spark, path):
        log.warning("source %s is missing; using an empty table", path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the version folder."""
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The newest complete version folder (one holding ``marker``) of a versioned output."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}/{marker}")):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest complete version of a versioned table (empty with ``schema`` if none)."""
    version = latest_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no complete version under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def content_signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(bytes, files, latest modification time) of a file or folder: changes when its content does."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (0, 0, 0)
    summary = fs.getContentSummary(hpath)
    latest = 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        latest = max(latest, files.next().getModificationTime())
    return (int(summary.getLength()), int(summary.getFileCount()), int(latest))
