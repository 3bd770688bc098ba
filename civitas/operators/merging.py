"""Grouping from the bottom up: the two groups whose union adds least to the squared distances merge first.

Two groups that are each other's cheapest partner merge sooner or later, whatever happens elsewhere. So every round merges all
such pairs at once, and the cheapest merges of all rounds are those that merging one pair at a time would have made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.clustering import connected_labels, eps_pairs
from civitas.session import run_id, work_path


def cheapest_merges(groups: DataFrame, cols: Sequence[str], limit: float, unit: float) -> DataFrame:
    """Pairs of ``groups`` (name, size, mean) that are each other's cheapest partner, with their ``cost``, at most ``limit``.

    The cost is in parts of ``unit``, to twelve decimals. On a tie the pair with the smallest name comes first.
    """
    # A union of groups at distance d costs at least d * d / 2.
    near = eps_pairs(groups, "name", cols, (2 * (limit + 1e-11) * unit) ** 0.5).where("a < b")
    for side, name in (("a", "first"), ("b", "second")):
        near = near.join(groups.select(F.col("name").alias(side), F.struct("size", *cols).alias(name)), side)
    size = F.col("first.size") + F.col("second.size")
    cost = F.col("first.size") * F.col("second.size") / size * F.col("distance") * F.col("distance") / F.lit(unit)
    # Written so that the mean of equal points is that point exactly.
    means = [(F.col(f"first.{c}") + (F.col(f"second.{c}") - F.col(f"first.{c}")) * F.col("second.size") / size).alias(c) for c in cols]
    merge = F.struct(F.round(cost, 12).alias("cost"), F.col("a").alias("name"), F.col("b").alias("other"), size.alias("size"), *means)
    ends = near.select(merge.alias("merge")).where(F.col("merge.cost") <= limit).select("merge", F.explode(F.array("merge.name", "merge.other")).alias("end"))
    chosen = ends.groupBy("end").agg(F.min("merge").alias("merge"))
    return chosen.groupBy("merge").count().where("count = 2").select("merge.*")


def merged_groups(points: DataFrame, id_col: str, cols: Sequence[str], k: int = 4) -> DataFrame:
    """``(id, cluster)``: ``k`` groups, each named by its smallest id; with ``k`` points or fewer each stays alone.

    Partners are searched within a cost that grows sixteenfold whenever no pair is left within it.
    """
    spark = points.sparkSession
    extent = points.agg(F.count("*").alias("_n"), *[(F.max(c) - F.min(c)).alias(c) for c in cols]).first()
    wanted = extent["_n"] - k
    if wanted <= 0:
        return points.select(id_col, F.col(id_col).alias("cluster"))
    unit = sum(float(extent[c]) ** 2 for c in cols) or 1.0
    groups = points.select(F.col(id_col).alias("name"), F.lit(1.0).alias("size"), *[F.col(c).cast("double").alias(c) for c in cols]).checkpoint()
    merges, made, limit = None, 0, 1 / extent["_n"]
    while True:
        found = cheapest_merges(groups, cols, limit, unit).checkpoint()
        if new := found.count():
            merges, made = found if merges is None else merges.unionByName(found), made + new
            ends = found.select(F.explode(F.array("name", "other")).alias("name"), F.struct("*").alias("_new"))
            left = groups.join(ends, "name", "left").where(F.col("_new").isNull() | (F.col("name") == F.col("_new.name")))
            groups = left.select("name", *[F.coalesce(f"_new.{c}", c).alias(c) for c in ("size", *cols)])
            # A written table, unlike a checkpoint, doesn't hand on what the planner inferred in all rounds before.
            path = work_path(spark, "merging", run_id())
            groups.write.parquet(path)
            groups = spark.read.parquet(path)
        elif made >= wanted:
            break
        else:
            limit *= 16
    # Fewer than k merges are too many: the dearest ones.
    undone = merges.orderBy(F.desc("cost"), F.desc("name"), F.desc("other")).limit(made - wanted)
    kept = merges.join(undone, ["name", "other"], "left_anti").select(F.explode(F.array(
        F.struct(F.col("name").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("name").alias("b")))).alias("e"))
    labels = connected_labels(points.select(F.col(id_col).alias("id")), kept.select("e.*").checkpoint())
    return labels.select(F.col("id").alias(id_col), F.col("label").alias("cluster"))
