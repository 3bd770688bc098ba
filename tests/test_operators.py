"""Relational and statistical operators against brute-force Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from civitas.operators import relational as R
from civitas.operators import stats as S


def avg_ranks(xs):
    order = sorted(range(len(xs)), key=lambda i: xs[i])
    ranks = [0.0] * len(xs)
    i = 0
    while i < len(xs):
        j = i
        while j + 1 < len(xs) and xs[order[j + 1]] == xs[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def pearson(a, b):
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    va = math.sqrt(sum((x - ma) ** 2 for x in a))
    vb = math.sqrt(sum((y - mb) ** 2 for y in b))
    return cov / (va * vb) if va and vb else None


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "b", "a", "c", "d", None, None, None]], "v string")
    assert [tuple(r) for r in R.top_values(df, "v", 3).collect()] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_keep_top_and_grid(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "p"), ("y", "q"), ("z", "p")], "r string, c string")
    assert R.keep_top(df, "r", 1).count() == 2
    grid = {(a, b): n for a, b, n in R.grid_counts(df, "r", "c", ["x", "y"], ["p", "q"]).collect()}
    assert grid == {("x", "p"): 2, ("x", "q"): 0, ("y", "p"): 0, ("y", "q"): 1}


def test_null_status_counts(spark):
    df = spark.createDataFrame([("k", "PENDENTE"), ("k", "ATENDIDA"), ("k", None)], "k string, status string")
    assert tuple(R.backlog_counts(df, ["k"]).select("total", "backlog", "resolved").first()) == (2, 1, 2)


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, w int")
    joined = left.join(right, R.null_safe_join_keys(left, right, ["k"]), "left").select(left["v"], right["w"]).collect()
    assert sorted(tuple(r) for r in joined) == [(1, 10), (2, 20)]


def test_not_equal_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert df.where(~F.col("c").eqNullSafe("a")).count() == 2


def test_row_positions_are_a_permutation(spark):
    rows = [(random.Random(i).randint(0, 50),) for i in range(3000)]
    df = spark.createDataFrame(rows, "v int").repartition(7)
    got = R.row_positions(df, ["v"], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 3001))
    ordered = [r["v"] for r in sorted(got, key=lambda r: r["pos"])]
    assert ordered == sorted(v for (v,) in rows)


def test_running_sum(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(1, 200)], "k int, w int").repartition(5)
    got = {r["k"]: r["before"] for r in R.exclusive_running_sum(df, ["k"], "w", "before").collect()}
    assert all(got[k] == sum(2 * j for j in range(1, k)) for k in got)


def test_zip_rows_pads_shorter_side(spark):
    a = spark.createDataFrame([("x",), ("y",)], "a string")
    b = spark.createDataFrame([(3,), (1,), (2,)], "b int")
    assert [tuple(r) for r in R.zip_rows(a, b, ["a"], ["b"]).collect()] == [("x", 1), ("y", 2), (None, 3)]


def test_suggest_pins_chosen_first(spark):
    df = spark.createDataFrame([(v,) for v in ["ALTO A", "ALTO B", "Baixo", "alto c", None]], "v string")
    got = [tuple(r) for r in R.suggest(df, "v", "alto", chosen=["ALTO B", "ZZ"]).collect()]
    assert got == [(1, "ALTO B"), (2, "ZZ"), (3, "ALTO A"), (4, "alto c")]
    assert R.suggest(df, "v", "").count() == 4
    assert R.suggest(df, "v", "", ["Baixo"], limit=1).count() == 1


def test_drop_latest(spark):
    df = spark.createDataFrame([("2024-01", 1), ("2024-02", 2), ("2023-12", 3)], "m string, n int")
    assert sorted(r["m"] for r in R.drop_latest(df, "m").collect()) == ["2023-12", "2024-01"]


def test_spearman_with_ties(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (2, 5), (4, 1)], "x int, y int")
    rho = {(r["x"], r["y"]): r["rho"] for r in S.spearman(df, ["x", "y"]).collect()}
    assert rho[("x", "y")] == pytest.approx(-0.316228, abs=1e-6)
    assert rho[("x", "x")] == 1.0 and rho[("y", "x")] == rho[("x", "y")]


def test_spearman_random_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 9), rnd.randint(0, 30), rnd.random(), 5) for _ in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c double, k int")
    rho = {(r["x"], r["y"]): r["rho"] for r in S.spearman(df, ["a", "b", "c", "k"]).collect()}
    cols = list(zip(*rows))
    ranks = [avg_ranks(list(c)) for c in cols]
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            if i != j:
                assert rho[(x, y)] == pytest.approx(pearson(ranks[i], ranks[j]), abs=1e-9)
    assert rho[("a", "k")] is None and rho[("k", "k")] == 1.0


def test_spearman_pairwise_uses_complete_rows(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, None), (3.0, 4.0, 1.0), (4.0, 3.0, None), (None, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    rho = {(r["x"], r["y"]): r["rho"] for r in S.spearman_pairwise(df, ["a", "b", "c"]).collect()}
    for x, y, i, j in (("a", "b", 0, 1), ("a", "c", 0, 2), ("b", "c", 1, 2)):
        pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
        want = pearson(avg_ranks([p[0] for p in pairs]), avg_ranks([p[1] for p in pairs]))
        assert rho[(x, y)] == pytest.approx(want)


def test_standardise_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (4.0,)], "v double")
    z = [r["z_v"] for r in S.standardise(df, ["v"]).collect()]
    std = math.sqrt(sum((v - 2.25) ** 2 for v in (1, 2, 2, 4)) / 4)
    assert std == pytest.approx(1.0897, abs=1e-4)
    assert z == pytest.approx([(v - 2.25) / std for v in (1, 2, 2, 4)])
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [r["z_v"] for r in S.standardise(const, ["v"]).collect()] == [0.0, 0.0]


def test_linear_trend(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.1), (4, 7.9)], "x bigint, y double")
    r = S.linear_trend(df, "x", "y").first()
    xs, ys = [1, 2, 4], [2.0, 4.1, 7.9]
    mx, my = sum(xs) / 3, sum(ys) / 3
    slope = sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / sum((a - mx) ** 2 for a in xs)
    assert r["slope"] == pytest.approx(slope) and r["y_at_max"] == pytest.approx(slope * 4 + (my - slope * mx))
    single = spark.createDataFrame([(3, 1.0), (3, 2.0)], "x bigint, y double")
    assert S.linear_trend(single, "x", "y").first()["slope"] is None


def test_exact_quantile(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "d int")
    assert df.select(F.percentile("d", F.lit(0.9))).first()[0] == pytest.approx(7.9)


def test_row_positions_add_up_partitions_only(spark):
    df = spark.range(1000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("v"))
    placed = R.row_positions(df, ["v"], "pos")
    assert placed._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    assert placed.where(F.col("pos") != F.col("v") + 1).count() == 0 and placed.count() == 1000
