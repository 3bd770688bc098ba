"""Approximate nearest neighbours along several Hilbert curves.

Each curve orders the vectors by the Hilbert key of a random projection to a few shifted dimensions. Boundaries
from a sample cut every curve into ranges of about equal counts. A query is compared with all vectors in its own
range and the neighbouring ones, and the best of all curves are merged by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.common import bounded_sample, documents, settled
from civitas.llm.vectors import finite_vectors, in_blocks, matrix

CURVES, RANGES, REACH = 14, 20, 1
DIMENSIONS, BITS = 6, 10
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with integer coordinates below 2 ** ``bits``; a row per point.

    From the highest bit down, each coordinate's bit tells how the lower bits of the curve's cell are turned; the
    turned bits, as a Gray code over all coordinates, are the key.
    """
    axes = [column.copy() for column in cells.astype(np.int64).T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit & 1).astype(bool)
            swapped = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    key, parity = np.zeros(len(cells), dtype=np.int64), np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            key = key << 1 | parity
    return key


@dataclass
class Curves:
    """For each curve: a projection, the quantiles and shifts that give cells, and the keys between ranges."""

    center: np.ndarray
    projections: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray
    bounds: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, ranges: int) -> Curves:
        random = np.random.default_rng(7)
        size = sample.shape[1]
        kept = min(DIMENSIONS, size)
        projections = np.stack([np.linalg.qr(random.normal(size=(size, kept)))[0] for _ in range(curves)])
        center = sample.mean(axis=0)
        levels = np.linspace(0, 1, 257)
        quantiles = np.quantile(np.einsum("nd,cdk->cnk", sample - center, projections), levels, axis=1).transpose(1, 2, 0)
        fitted = cls(center, projections, quantiles, random.random((curves, kept)) / 2, [])
        steps = np.arange(1, ranges) / ranges
        # A key that fills several ranges is one bound, so that the ranges beside it stay neighbours.
        fitted.bounds = [np.unique(np.quantile(fitted.keys(sample, curve), steps, method="nearest")) for curve in range(curves)]
        return fitted

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        """Coordinates become their quantile, halved and shifted, so that every curve breaks space elsewhere."""
        places = (vectors - self.center) @ self.projections[curve]
        levels = np.linspace(0, 0.5, self.quantiles.shape[2])
        spread = np.stack([np.interp(p, q, levels) for p, q in zip(places.T, self.quantiles[curve], strict=True)], axis=1)
        return hilbert_keys((spread + self.shifts[curve]) * ((1 << BITS) - 1), BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's range on each curve."""
        return np.stack([np.searchsorted(bounds, self.keys(vectors, curve)) for curve, bounds in enumerate(self.bounds)], axis=1).astype(np.int32)


def nearest_in_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of each query in every pair of a query block and a candidate block."""
    for batch in batches:
        for row in range(batch.num_rows):
            queries, points = matrix(batch, row, "query_ids", "query_values")
            ids, vectors = matrix(batch, row, "ids", "values")
            scores = points.astype(np.float64) @ vectors.astype(np.float64).T
            scores[queries[:, None] == ids] = -np.inf
            if len(ids) > k:
                # Equal scores at the edge go to the smaller ids.
                order = np.argsort(ids)
                ids, scores = ids[order], scores[:, order]
                edge = np.partition(scores, len(ids) - k, axis=1)[:, [len(ids) - k]]
                over, at = scores > edge, scores == edge
                at &= np.cumsum(at, axis=1) <= k - over.sum(axis=1, keepdims=True)
                taken = over | at
            else:
                taken = np.ones(scores.shape, dtype=bool)
            q, c = np.nonzero(taken & np.isfinite(scores))
            yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(ids[c]), pa.array(scores[q, c])], ["query_id", "vec_id", "score"])


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector: str = "embedding", curves: int = CURVES, ranges: int = RANGES, reach: int = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` rows with the largest inner product for each query.

    ``queries``: some of the rows; a query is no neighbour of itself. More ``curves`` or ``reach`` find more of the
    true neighbours and cost more: a query meets (2 reach + 1) / ``ranges`` of all rows on each curve, and all rows of a
    table with fewer than 12 k different vectors. Vectors that
    are null, zero, of another length than most, or hold null or non-finite components take no part. Of equal
    vectors only the first k + 1 by id can be among the nearest, so only those are candidates. Ties go to the
    smaller id; an empty table gives an empty result; other columns are ignored.
    """
    spark = rows.sparkSession
    zero = F.forall("vector", lambda x: x == 0)
    valid = settled(finite_vectors(rows, id_column, vector).where(~zero))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == sizes[0])
    sample = np.stack(bounded_sample(valid, SAMPLE_ROWS, "id").select("vector").toPandas()["vector"]).astype(np.float64)
    # A small table has fewer ranges, down to a single one, so that a query still meets enough different vectors.
    ranges = min(ranges, max(len(np.unique(sample, axis=0)) // (4 * k), 1))
    shared = spark.sparkContext.broadcast(Curves.fit(sample, curves, ranges))

    @F.pandas_udf("array<int>")
    def ranges_of(vectors: pd.Series) -> pd.Series:
        return pd.Series([*shared.value.ranges(np.stack(vectors).astype(np.float64))]) if len(vectors) else pd.Series([], dtype=object)

    placed = settled(valid.withColumn("ranges", ranges_of("vector")))
    first = Window.partitionBy("vector").orderBy("id")
    candidates = placed.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") <= k + 1)
    blocks = in_blocks(candidates.select("id", "vector", F.posexplode("ranges").alias("curve", "range")), "curve", "range", most=BLOCK_ROWS)
    asked = placed.join(queries.select(F.col(id_column).cast("long").alias("id")).distinct(), "id", "left_semi")
    asked = in_blocks(asked.select("id", "vector", F.posexplode("ranges").alias("curve", "range")), "curve", "range", most=BLOCK_ROWS // 8)
    near = F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1))))
    asked = asked.select("curve", near.alias("range"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    found = blocks.join(asked, ["curve", "range"]).select("query_ids", "query_values", "ids", "values")
    found = found.mapInArrow(lambda batches: nearest_in_blocks(batches, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every embedding whose id is divisible by 20."""
    rows = documents(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)
