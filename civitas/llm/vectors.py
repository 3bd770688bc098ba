"""Vectors in blocks: many rows' vectors as one row, for matrix products in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector has components, all of them finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")).where((F.size("vector") > 0) & good)


def in_blocks(rows: DataFrame, *groups: str, most: int) -> DataFrame:
    """(groups, block, ids, values): the rows of each group in blocks of about ``most`` rows.

    ``rows`` has columns id and vector; ``values`` holds a block's vectors one after another. Groups must be few:
    their counts are broadcast. A group of any size is dealt over as many blocks as it needs, by the ids' hash.
    """
    parts = rows.groupBy(*groups).agg(F.ceil(F.count("*") / most).alias("_parts"))
    return (
        rows.join(F.broadcast(parts), list(groups))
        .groupBy(*groups, F.pmod(F.xxhash64("id"), F.col("_parts")).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
        .select(*groups, "block", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("values"))
    )


def matrix(batch: pa.RecordBatch, row: int, ids: str, values: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of a block, as arrays."""
    own = batch.column(ids)[row].values.to_numpy(zero_copy_only=False)
    return own, batch.column(values)[row].values.to_numpy(zero_copy_only=False).reshape(len(own), -1)
