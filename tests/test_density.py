"""Hierarchical density groups against a plain version that lowers the level link by link."""

from __future__ import annotations

import bisect
import math
import random

import pytest

from civitas.operators.density import density_groups, spanning_links


def plain_groups(points: dict, smallest: int) -> dict:
    names = sorted(points)
    core = {a: sorted(math.dist(points[a], points[b]) for b in names if b != a)[1] for a in names}
    level = {(a, b): max(core[a], core[b], math.dist(points[a], points[b])) for a in names for b in names if a < b}

    def parts(group, below):
        left, found = set(group), []
        while left:
            stack, part = [left.pop()], set()
            while stack:
                a = stack.pop()
                part.add(a)
                near = {b for b in left if level[min(a, b), max(a, b)] < below}
                left -= near
                stack += near
            found.append(part)
        return found

    def grow(group, birth):
        """Stability of a group, and the chosen groups inside it with theirs."""
        left, gone, members = set(group), [], set(group)
        while True:
            # The highest level at which the group comes apart; below it, it stays apart.
            levels = sorted({level[a, b] for a in left for b in left if a < b} - {0.0})
            at = ([0.0] + levels)[bisect.bisect_left(levels, True, key=lambda d: len(parts(left, d)) == 1)]
            large = [p for p in parts(left, at) if len(p) >= smallest] if at else []
            if len(large) != 1:
                gone += [at] * len(left)
                break
            gone += [at] * (len(left) - len(large[0]))
            left = large[0]
        own = math.fsum((1 / d if d else math.inf) - 1 / birth for d in gone)
        inner = [grow(p, at) for p in large]
        total, chosen = sum(i[0] for i in inner), [c for i in inner for c in i[1]]
        if birth < math.inf and not (chosen and total > own):
            return own, [members]
        return total, chosen

    return {a: min(group) for group in grow(names, math.inf)[1] for a in group}


def cloud(seed: int, size: int) -> dict:
    """Three clouds, scattered points and exact copies, on a coarse grid so that many distances are equal."""
    draw = random.Random(seed)
    centres = [(0, 0, 0.5), (6, 1, 0.8), (2, 7, 0.3), (3, 3, 4)]
    places = [(draw.gauss(x, s), draw.gauss(y, s)) for x, y, s in (draw.choice(centres) for _ in range(size - 5))]
    places = [(round(x * 8) / 8, round(y * 8) / 8) for x, y in places]
    return {f"p{i:03d}": place for i, place in enumerate([*places, *places[:1] * 5])}


@pytest.mark.parametrize(("seed", "size"), [(1, 120), (2, 9)])
def test_groups_equal_a_plain_version(spark, seed, size):
    points = cloud(seed, size)
    rows = spark.createDataFrame([(name, float(x), float(y)) for name, (x, y) in points.items()], "id string, x double, y double")
    got = {row["id"]: row["cluster"] for row in density_groups(rows, "id", ["x", "y"]).collect()}
    want = plain_groups(points, 3)
    assert got == {name: want.get(name) for name in points}


def test_few_or_equal_points_are_outliers(spark):
    for places in ([], [(0.0, 0.0)], [(0.0, 0.0), (1.0, 1.0)], [(2.0, 2.0)] * 6):
        rows = spark.createDataFrame([(str(i), *place) for i, place in enumerate(places)], "id string, x double, y double")
        assert {row["cluster"] for row in density_groups(rows, "id", ["x", "y"]).collect()} <= {None}
        assert spanning_links(rows, "id", ["x", "y"]).count() == (len(places) - 1 if len(places) > 2 else 0)
