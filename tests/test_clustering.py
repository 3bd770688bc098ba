"""Clustering operators against brute-force Python and their stated laws."""

from __future__ import annotations

import math
import random
import threading

import pytest
from civitas.plans.areas import AREA_METRICS, TICKET_FEATURES, paired_correlations


def points_df(spark, pts):
    return spark.createDataFrame([(f"p{i:03d}", float(x), float(y)) for i, (x, y) in enumerate(pts)], "id string, x double, y double")


def brute_pairs(pts, eps):
    out = set()
    for i, a in enumerate(pts):
        for j, b in enumerate(pts):
            if i != j and math.dist(a, b) <= eps:
                out.add((f"p{i:03d}", f"p{j:03d}"))
    return out


def brute_dbscan(pts, eps, min_pts):
    ids = [f"p{i:03d}" for i in range(len(pts))]
    nbrs = {ids[i]: {ids[j] for j in range(len(pts)) if j != i and math.dist(pts[i], pts[j]) <= eps} for i in range(len(pts))}
    core = {p for p in ids if len(nbrs[p]) + 1 >= min_pts}
    label = {}
    for p in sorted(core):
        if p in label:
            continue
        stack, comp = [p], set()
        while stack:
            q = stack.pop()
            if q in comp:
                continue
            comp.add(q)
            stack.extend(n for n in nbrs[q] if n in core and n not in comp)
        name = min(comp)
        for q in comp:
            label[q] = name
    out = {}
    for p in ids:
        if p in core:
            out[p] = (True, label[p])
        else:
            names = [label[n] for n in nbrs[p] if n in core]
            out[p] = (False, min(names) if names else None)
    return out


def scenario():
    rnd = random.Random(3)
    a = [(rnd.gauss(0, 0.1), rnd.gauss(0, 0.1)) for _ in range(30)]
    b = [(rnd.gauss(3, 0.1), rnd.gauss(3, 0.1)) for _ in range(30)]
    bridge = [(1.5, 1.5)]
    far = [(10.0, -10.0)]
    return a + b + bridge + far


def test_correlations_by_position_use_the_rows_that_each_pair_has(spark):
    """Invented areas and tickets; the third ticket has no area beside it."""
    profile = spark.createDataFrame([("B", 9, 1, 8, 10.0, 90.0), ("A", 5, 2, 3, 40.0, 60.0)], ["area", *AREA_METRICS])
    days = [3, 1, 2]
    tickets = spark.createDataFrame([(f"2024-01-0{d}", "A", "X", d, d, d % 2, 1, 1, 0, 0, 0) for d in days], ["demand_ts", "area", "category", *TICKET_FEATURES[:-1]])
    found = {(r["x"], r["y"]): (r["pairs"], r["rho"]) for r in paired_correlations(profile, tickets).collect()}
    assert len(found) == 13 * 13
    # Area A stands beside the first day, B beside the second.
    assert found["volume", "month"] == found["month", "volume"] == (2, pytest.approx(1.0))
    assert found["backlog", "day_of_month"] == (2, pytest.approx(-1.0))
    assert found["month", "day_of_month"] == (3, pytest.approx(1.0))
    assert found["volume", "volume"] == (2, 1.0) and found["month", "month"] == (3, 1.0)
    assert found["volume", "rainy"] == (2, None) and found["month", "rainy"] == (3, None)


def test_correlations_by_position_may_include_the_outcome(spark):
    """Invented areas and tickets; the two outcomes of one opening time stand in order."""
    profile = spark.createDataFrame([("A", 5, 2, 3, 40.0, 60.0), ("B", 9, 1, 8, 10.0, 90.0)], ["area", *AREA_METRICS])
    tickets = spark.createDataFrame([("2024-01-01", "A", "X", 1, 1, 0, 1, 1, 0, 0, 0, b) for b in (1, 0)], ["demand_ts", "area", "category", *TICKET_FEATURES])
    found = {(r["x"], r["y"]): r["rho"] for r in paired_correlations(profile, tickets, TICKET_FEATURES).collect()}
    assert len(found) == 14 * 14 and found["volume", "bottleneck"] == pytest.approx(1.0)
