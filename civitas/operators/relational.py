"""Reusable relational operators over any table; columns are passed by name.

Top-k lists are small by construction (k rows), so they are the only sides broadcast
explicitly; every other join is left to adaptive execution, which broadcasts a side only
after measuring it and otherwise sort-merges with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions.text import BACKLOG_STATUSES, is_backlog


def value_counts(df: DataFrame, col: str, name: str = "tickets") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, col: str, k: int, name: str = "tickets", rank: str | None = "rank") -> DataFrame:
    """The ``k`` most frequent non-null values, ties broken by value ascending, with their rank."""
    top = value_counts(df, col, name).orderBy(F.desc(name), F.asc(col)).limit(k)
    if rank is None:
        return top
    # At most k rows remain here, so one ordered window is cheap.
    order = Window.orderBy(F.desc(name), F.asc(col))
    return top.select(F.row_number().over(order).cast("int").alias(rank), col, name)


def keep_top(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among its ``k`` most frequent values (broadcast semi-join of k rows)."""
    top = top_values(df, col, k, rank=None).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def top_list(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` most frequent values as a Python list (k is small: a chart axis)."""
    return [row[col] for row in top_values(df, col, k, rank=None).collect()]


def grid_counts(df: DataFrame, row_col: str, col_col: str, row_values: Sequence, col_values: Sequence, name: str = "tickets") -> DataFrame:
    """Contingency counts for every pair of the given row and column values, zeros included."""
    filtered = df.where(F.col(row_col).isin(list(row_values)) & F.col(col_col).isin(list(col_values)))
    counts = filtered.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(name))
    spark = df.sparkSession
    grid = spark.createDataFrame([(r, c) for r in row_values for c in col_values], f"{row_col} string, {col_col} string")
    return grid.join(counts, [row_col, col_col], "left").select(
        row_col, col_col, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def backlog_counts(
    df: DataFrame,
    keys: Sequence[str],
    status: str = "status",
    statuses: Sequence[str] = BACKLOG_STATUSES,
    null_as_resolved: bool = True,
) -> DataFrame:
    """Per group: ``total`` rows with a status, ``backlog`` rows waiting, ``resolved`` the others.

    With ``null_as_resolved`` a null status counts as resolved (it is not in the waiting set).
    """
    waiting = is_backlog(F.col(status), statuses)
    resolved = ~waiting if null_as_resolved else (~waiting & F.col(status).isNotNull())
    return df.groupBy(*keys).agg(
        F.count(status).alias("total"),
        F.count_if(waiting).alias("backlog"),
        F.count_if(resolved).alias("resolved"),
    )


def pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``; null when ``whole`` is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), F.nullif(w, F.lit(0)).cast("double")) * F.lit(100.0)


def share_within(df: DataFrame, keys: Sequence[str], col: str, name: str = "percent") -> DataFrame:
    """``col`` as a percentage of its sum within each group of ``keys`` (input is aggregated)."""
    w = Window.partitionBy(*keys)
    return df.withColumn(name, F.col(col) / F.sum(col).over(w) * F.lit(100.0))


def drop_latest(df: DataFrame, col: str) -> DataFrame:
    """Remove the rows holding the largest value of ``col``; ``df`` is aggregated, so it has few rows."""
    return df.withColumn("_latest", F.max(col).over(Window.partitionBy())).where(F.col(col) < F.col("_latest")).drop("_latest")


def distinct_sorted(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col``."""
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def suggest(
    df: DataFrame, col: str, text: str, chosen: Sequence[str] = (), limit: int = 100
) -> DataFrame:
    """Type-ahead: chosen values first (in their order), then the distinct values that contain ``text``
    case-insensitively, ascending, without the chosen ones; ``limit`` values in all.  An empty text finds
    every value."""
    chosen = list(dict.fromkeys(chosen))[:limit]
    pinned = df.sparkSession.createDataFrame([(i + 1, v) for i, v in enumerate(chosen)], "pos int, value string")
    found = distinct_sorted(df, col).where(F.upper(F.col(col)).contains((text or "").upper()))
    if chosen:
        found = found.where(~F.col(col).isin(chosen))
    # At most ``limit`` rows remain, so one ordered window is cheap.
    numbered = found.orderBy(col).limit(limit - len(chosen)).select(
        (F.row_number().over(Window.orderBy(col)) + F.lit(len(chosen))).cast("int").alias("pos"), F.col(col).alias("value")
    )
    return pinned.unionByName(numbered)


def exclusive_running_sum(df: DataFrame, order_cols: Sequence[Column | str], weight: Column | str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows before this one in the global order.

    Distributed: the rows are range-partitioned by the order, each partition sums its own
    rows, and a table with one row per partition supplies the offsets.  The ordered rows are
    checkpointed first so that partition ids stay fixed between the two passes.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    # Materialise the input once: the range sampling and the sort would otherwise each
    # recompute the whole upstream plan.
    staged = df.withColumn("_w", w).checkpoint()
    ordered = staged.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint().withColumn("_part", F.shiftright("_mid", 33))
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    parts = ordered.groupBy("_part").agg(F.sum("_w").alias("_total"))
    # One row per partition: bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(name), F.col("_mid").alias("_order")
    )


def row_positions(df: DataFrame, order_cols: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add a 1-based position of each row in the global order of ``order_cols`` (ties arbitrary)."""
    # The ids count up from 0 in each partition, whose number stands above them; so only the partitions' sizes are added up.
    ordered = df.checkpoint().orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mid") - F.shiftleft("_part", 33)
    return ordered.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_offset") + within + 1).cast("bigint").alias(name))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """Place two tables side by side by row position; the shorter side is padded with nulls."""
    a = row_positions(left, left_order, "_pos")
    b = row_positions(right, right_order, "_pos")
    return a.join(b, "_pos", "full").orderBy("_pos").drop("_pos")


def null_safe_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on all keys with null equal to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
