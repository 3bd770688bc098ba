"""Shards of near-equal size from sampled splitters.

A size-weighted sample of the keys gives quantile boundaries. They cut the key space into many small
ranges, which are then measured exactly; ranges that came out overfull (one key with very many rows) are
subdivided. Neighbouring ranges are joined into shards at the cuts nearest to equal size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.common import documents, settled, uniform

SHARDS = 40
#: Bytes that each record costs beside its text.
RECORD_BYTES = 16


def splitters(rows: DataFrame, key: str, size: str, tie: str, ranges: int, sample_rows: int) -> np.ndarray:
    """Up to ``ranges - 1`` ascending keys that cut ``rows`` into ranges of about equal size.

    A row enters the sample with a probability in proportion to its size, so about ``sample_rows`` rows
    reach the driver, whatever the table's length.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    expected = F.col(size) * (sample_rows / max(total, 1))
    drawn = rows.where(uniform(F.col(tie), F.lit("sample")) < expected).select(key, F.greatest(expected, F.lit(1.0)).alias("weight")).toPandas()
    if drawn.empty:
        return np.array([], dtype=np.int64)
    drawn = drawn.sort_values(key)
    filled = drawn["weight"].cumsum().to_numpy()
    at = np.searchsorted(filled, filled[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn[key].to_numpy()[np.minimum(at, len(drawn) - 1)])


def assign_shards(rows: DataFrame, key: str, size: str, tie: str, shards: int = SHARDS, pieces: int = 64, sample_rows: int = 60_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key``: a long column; rows with equal keys stay neighbours. ``size``: a positive long column.
    ``tie``: a column that tells rows with equal keys apart. Shards differ by about one piece, i.e. a
    ``pieces``-th of a shard, or by the largest single row. ``rows`` is read four times: pass a stored
    table. Repeated rows get slots of their own; an empty table gives an empty result. Columns of
    ``rows`` named like the working columns (``_range``, ``_part``, ``_first``, ``shard``, ``slot``)
    are replaced.
    """
    spark = rows.sparkSession
    cuts = splitters(rows, key, size, tie, shards * pieces, sample_rows)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right").astype("int32"))

    ranged = rows.withColumn("_range", range_of(key))
    measured = ranged.groupBy("_range").agg(F.sum(size).alias("size")).toPandas()
    fair = max(measured["size"].sum() / (shards * pieces), 1) if len(measured) else 1
    parts = [(int(r), int(-(-s // fair))) for r, s in zip(measured["_range"], measured["size"], strict=True) if s > 2 * fair]
    overfull = spark.createDataFrame(parts, "_range int, _parts int")
    # Both tables have a row for a range at most, and ranges are bounded by the parameters.
    divided = (
        ranged.join(F.broadcast(overfull), "_range", "left")
        .withColumn("_part", F.floor(uniform(F.col(tie), F.lit("part")) * F.coalesce("_parts", F.lit(1))).cast("int"))
        .drop("_parts")
    )
    table = divided.groupBy("_range", "_part").agg(F.sum(size).alias("size"), F.count("*").alias("rows")).toPandas()
    table = table.sort_values(["_range", "_part"], ignore_index=True)
    middle = table["size"].cumsum() - table["size"] / 2
    table["shard"] = np.minimum(middle * shards // max(table["size"].sum(), 1), shards - 1).astype("int32")
    table["_first"] = table.groupby("shard")["rows"].cumsum() - table["rows"]
    placed = table[["_range", "_part", "shard", "_first"]].astype(int).to_numpy().tolist()
    placed = spark.createDataFrame(placed, "_range int, _part int, shard int, _first long")
    order = Window.partitionBy("_range", "_part").orderBy(key, tie)
    return (
        divided.drop("shard", "slot", "_first").join(F.broadcast(placed), ["_range", "_part"])
        .withColumn("slot", (F.col("_first") + F.row_number().over(order) - 1).cast("long"))
        .drop("_range", "_part", "_first")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 40 of near-equal bytes; copies of a text stay together where they fit.

    A null text counts as empty. Documents are keyed by the hash of their text.
    """
    text = F.coalesce("text", F.lit(""))
    sized = settled(documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ))
    return assign_shards(sized, "text_hash", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
