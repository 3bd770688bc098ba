"""Rank correlation, standardisation and least-squares trend as DataFrame jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.relational import exclusive_running_sum


def spearman(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman matrix in long form ``(x, y, rho)``: Pearson correlation of average ranks.

    Rows with a null in any column are left out.  The diagonal is 1; a constant column gives a
    null correlation with every other column.
    """
    return spearman_pairwise(df.dropna(subset=list(cols)), cols)


def spearman_pairwise(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman matrix where each pair uses the rows in which both columns are present."""
    return spearman_counted(df, cols).drop("pairs")


def spearman_counted(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``spearman_pairwise`` with ``pairs``, the number of rows in which both columns are present.

    Each row counts towards its combination of values in every pair of columns, before anything is shuffled;
    ranks and correlations are then taken from the counted combinations.
    """
    cols = list(cols)
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1 :]]
    present = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    if not pairs:
        return _matrix(df, cols, present, {})
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"{x}\u0001{y}").alias("pair"), F.col(x).cast("double").alias("a"), F.col(y).cast("double").alias("b"))
                    for x, y in pairs
                ]
            )
        ).alias("p")
    ).select("p.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stacked = stacked.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranks_a = _pair_ranks(stacked, "a")
    ranks_b = _pair_ranks(stacked, "b")
    ranked = stacked.join(ranks_a, ["pair", "a"]).join(ranks_b, ["pair", "b"])
    sums = ranked.groupBy("pair").agg(
        F.sum("n").alias("n"),
        F.sum(F.expr("n * a_rank * b_rank")).alias("ab"), F.sum(F.expr("n * a_rank * a_rank")).alias("aa"), F.sum(F.expr("n * b_rank * b_rank")).alias("bb"),
    )
    found = sums.select("pair", "n", F.try_divide("ab", F.sqrt("aa") * F.sqrt("bb")).alias("rho")).collect()
    return _matrix(df, cols, present, {tuple(row["pair"].split("\u0001")): (row["n"], row["rho"]) for row in found})


def _pair_ranks(stacked: DataFrame, col: str) -> DataFrame:
    """Average ranks of the values of ``col`` in each pair, less their mean."""
    counts = stacked.groupBy("pair", col).agg(F.sum("n").alias("_n"))
    before = exclusive_running_sum(counts, ["pair", col], "_n", "_before")
    firsts = before.groupBy("pair").agg(F.min("_before").alias("_start"), F.sum("_n").alias("_rows"))
    return before.join(firsts, "pair").select(
        "pair", col, (F.col("_before") - F.col("_start") + (F.col("_n") - F.col("_rows")) / F.lit(2.0)).alias(col + "_rank")
    )


def _matrix(df: DataFrame, cols: list[str], present, found: dict[tuple[str, str], tuple]) -> DataFrame:
    rows = []
    for x in cols:
        for y in cols:
            n, rho = (present[x], 1.0) if x == y else found.get((x, y)) or found.get((y, x)) or (0, None)
            rows.append((x, y, n, None if rho is not None and rho != rho else rho))
    return df.sparkSession.createDataFrame(rows, "x string, y string, pairs bigint, rho double")


def standardise(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>`` = (col - mean) / population std over all rows; a zero std gives 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = df
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        std = stats.select(f"s_{c}").scalar()
        out = out.withColumn(
            prefix + c,
            F.when(std > 0, (F.col(c) - mean) / std).otherwise(F.lit(0.0)).cast("double"),
        )
    return out


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with its values at the smallest and largest ``x``.

    Fewer than two distinct ``x`` values give a null slope and intercept.
    """
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    fit = df.agg(
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )
    return fit.select(
        "slope",
        "intercept",
        "x_min",
        "x_max",
        (F.col("slope") * F.col("x_min") + F.col("intercept")).alias("y_at_min"),
        (F.col("slope") * F.col("x_max") + F.col("intercept")).alias("y_at_max"),
    )
