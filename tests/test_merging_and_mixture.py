"""Groups from the bottom up against merging one pair at a time, and mixtures that empty what they don't need."""

from __future__ import annotations

import random

import pytest

from civitas.operators.merging import merged_groups

SCHEMA = "area string, x double, y double"


def plain_groups(points: dict, k: int) -> dict:
    groups = {name: [name] for name in points}

    def mean(members):
        return [sum(points[m][i] for m in members) / len(members) for i in (0, 1)]

    def cost(a, b):
        m, n = len(groups[a]), len(groups[b])
        return round(m * n / (m + n) * sum((p - q) ** 2 for p, q in zip(mean(groups[a]), mean(groups[b]))), 9)

    while len(groups) > k:
        _, a, b = min((cost(a, b), a, b) for a in groups for b in groups if a < b)
        groups[a] += groups.pop(b)
    return {member: name for name, members in groups.items() for member in members}


@pytest.mark.parametrize("step, shift", [(0.001, 0.0), (1.0, 100.0)])
def test_merging_equals_one_pair_at_a_time(spark, step, shift):
    """Whole steps give many ties and repeated points."""
    draw = random.Random(3)
    points = {f"A{i:02}": tuple(round(draw.gauss(0, 2) / step) * step for _ in "xy") for i in range(30)}
    rows = spark.createDataFrame([(n, x + shift, y + shift) for n, (x, y) in points.items()], SCHEMA)
    assert {r["area"]: r["cluster"] for r in merged_groups(rows, "area", ["x", "y"]).collect()} == plain_groups(points, 4)
