"""Exact nearest rows by inner product, with candidates ruled out through pivots.

Distances to a set of pivots are kept beside each row. By the triangle inequality the largest difference between
a query's and a row's pivot distances is a lower bound of their distance, and so an upper bound of their inner
product. Candidates are evaluated in the order of that bound until none of the rest can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.common import bounded_sample, documents, settled
from civitas.llm.vectors import finite_vectors, matrix

PIVOTS, SAMPLE_ROWS = 32, 4000
BLOCK_ROWS, QUERY_ROWS = 8192, 256


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of the sample, each as far as possible from those before."""
    chosen = [sample[0]]
    distance = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and distance.max() > 0:
        chosen.append(sample[distance.argmax()])
        distance = np.minimum(distance, ((sample - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in pivots.astype(np.float64)], axis=1))


def best_of_block(query: np.ndarray, at_least: float, limits: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's ``k`` best (scores, ids) of ``at_least`` or more; ``limits`` bounds each row's score from above."""
    scores, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.flatnonzero((limits >= at_least) & (limits > -np.inf))
    order = order[np.argsort(-limits[order])]
    step, start = 4 * k, 0
    while start < len(order):
        if len(scores) == k and limits[order[start]] < scores[-1]:
            break
        rows = order[start : start + step]
        scores, found = np.concatenate([scores, vectors[rows] @ query]), np.concatenate([found, ids[rows]])
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
        start, step = start + step, 2 * step
    return scores[scores >= at_least], found[scores >= at_least]


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of every candidate block for every query of the query block beside it.

    ``floors`` are the scores that a result must reach, one for each query.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            queries, points = matrix(batch, row, "query_ids", "query_values")
            ids, vectors = matrix(batch, row, "ids", "values")
            _, query_pivots = matrix(batch, row, "query_ids", "query_pivots")
            _, pivots = matrix(batch, row, "ids", "pivots")
            floors = batch.column("floors")[row].values.to_numpy(zero_copy_only=False)
            squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
            found = []
            for i, query in enumerate(points):
                apart = np.abs(pivots - query_pivots[i]).max(axis=1)
                both = squares + float((query.astype(np.float64) ** 2).sum())
                # The margin covers the rounding of the distances.
                limits = (both - apart**2) / 2 + 1 + 1e-9 * both
                limits[ids == queries[i]] = -np.inf
                scores, near = best_of_block(query, floors[i], limits, vectors, ids, k)
                found.append((np.full(len(near), queries[i]), near, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int, id_column: str = "id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product for each query, exactly.

    ``vector``: an array of longs; ``queries``: some of the rows. A query is no result of itself. Rows lie in blocks by
    their nearest pivot. Each query first searches a block of its own neighbourhood; the score it finds there is
    the floor for all other blocks. Every block of queries meets every block of rows, so the work grows with
    both; memory holds one pair of blocks. Null vectors and vectors of another length than most take no part; ties go
    to the smaller id; an empty table gives an empty result; other columns are ignored.
    """
    spark = rows.sparkSession
    valid = settled(rows.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).where(F.size("vector") > 0))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    valid = valid.where(F.size("vector") == sizes[0])
    sample = np.stack(bounded_sample(valid, SAMPLE_ROWS, "id").orderBy("id").select("vector").toPandas()["vector"])
    shared = spark.sparkContext.broadcast(far_apart(sample.astype(np.float64), PIVOTS))

    @F.pandas_udf("array<double>")
    def distances(vectors: pd.Series) -> pd.Series:
        return pd.Series([*pivot_distances(np.stack(vectors).astype(np.float64), shared.value)]) if len(vectors) else pd.Series([], dtype=object)

    placed = valid.withColumn("pivots", distances("vector"))
    placed = settled(placed.withColumn("home", F.array_position("pivots", F.array_min("pivots")).cast("int")))

    def blocks(part: DataFrame, most: int) -> DataFrame:
        """Blocks with pivot distances beside the vectors."""
        both = part.select("id", F.struct("vector", "pivots").alias("vector"), "home")
        parts = both.groupBy("home").agg(F.ceil(F.count("*") / most).alias("_parts"))
        return (
            both.join(F.broadcast(parts), "home").groupBy("home", F.pmod(F.xxhash64("id"), F.col("_parts")).alias("block"))
            .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
            .select("home", "block", F.col("rows.id").alias("ids"), F.flatten("rows.vector.vector").alias("values"), F.flatten("rows.vector.pivots").alias("pivots"))
        )

    stored = settled(blocks(placed, BLOCK_ROWS))
    asked = blocks(placed.join(queries.select(F.col(id_column).alias("id")).distinct(), "id", "left_semi"), QUERY_ROWS)
    asked = settled(asked.select("home", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), F.col("pivots").alias("query_pivots")))

    def search(pairs: DataFrame) -> DataFrame:
        own = pairs.select("query_ids", "query_values", "query_pivots", "floors", "ids", "values", "pivots")
        return own.mapInArrow(lambda batches: search_blocks(batches, k), "query_id long, vec_id long, score long")

    lowest = F.lit(-float("inf"))
    at_home = search(asked.withColumn("floors", F.transform("query_ids", lambda _: lowest)).join(stored.where("block = 0"), "home"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    keyed = asked.withColumn("number", F.monotonically_increasing_id())
    floored = (
        keyed.select("number", F.posexplode("query_ids").alias("at", "query_id")).join(floors, "query_id", "left")
        .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("floor", lowest).alias("floor")))).alias("sorted"))
        .select("number", F.col("sorted.floor").alias("floors"))
    )
    numbers = [(row["home"], row["block"]) for row in stored.select("home", "block").collect()]
    everywhere = F.explode(F.array(*[F.struct(F.lit(h).alias("home"), F.lit(b).cast("long").alias("block")) for h, b in numbers]))
    pairs = keyed.drop("home").join(floored, "number").withColumn("_to", everywhere).select("*", "_to.home", "_to.block")
    found = search(pairs.join(stored, ["home", "block"]))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_scaled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products for every embedding whose id is divisible by 100.

    Components count as whole 1024ths, rounded down.
    """
    rows = finite_vectors(documents(spark, data_dir, "embeddings"), "vec_id", "embedding")
    scaled = rows.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return exact_top_k(scaled, scaled.where(F.col("id") % 100 == 0), k=10)
