"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import checkpoint_root
from civitas.sources.tables import table_path

#: Words are runs of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the data folder, exactly as its files split it."""
    return spark.read.parquet(table_path(data_dir, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that it outlives executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the given columns alone: the same in every run and retry."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def folds(column: str, parts: int) -> Column:
    """The fold 0..parts-1 of a row, from the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def bounded_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by the hash of ``key``."""
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(uniform(*[F.col(k) for k in key]) < share)
