"""Hierarchical density clustering: groups that stay together longest as the density rises.

Two points are linked at a level when both have enough neighbours within it and lie within it of each other. Only the
links of a minimum spanning tree matter. Every task keeps the lightest links that join its part of them, which loses
none of the tree, and one task joins what they kept. It has one link less than there are points, and the
hierarchy of groups follows from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.clustering import eps_pairs, knn_distance


def _reach(points: DataFrame, id_col: str, cols: Sequence[str], core: DataFrame, eps: float) -> DataFrame:
    """Links ``(a, b, level)`` up to level ``eps``."""
    pairs = eps_pairs(points, id_col, cols, eps)
    pairs = pairs.join(core.select(F.col("id").alias("a"), F.col("core_distance").alias("core_a")), "a")
    pairs = pairs.join(core.select(F.col("id").alias("b"), F.col("core_distance").alias("core_b")), "b")
    return pairs.select("a", "b", F.greatest("distance", "core_a", "core_b").alias("level")).where(F.col("level") <= eps)


class Joined:
    """Groups of points that are merged two by two."""

    def __init__(self) -> None:
        self.owner: dict = {}

    def find(self, point):
        own = self.owner.setdefault(point, point)
        while own != self.owner[own]:
            self.owner[own] = own = self.owner[self.owner[own]]
        self.owner[point] = own
        return own

    def merge(self, a, b) -> bool:
        """Whether ``a`` and ``b`` were apart; the group of ``a`` names both from now on."""
        a, b = self.find(a), self.find(b)
        self.owner[b] = a
        return a != b


def lightest_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lightest links that hold together what all links of a partition hold together."""
    kept = None
    for batch in batches:
        links = (batch if kept is None else pd.concat([kept, batch])).sort_values(["level", "a", "b"])
        groups = Joined()
        kept = links[[groups.merge(a, b) for a, b in zip(links["a"], links["b"], strict=True)]]
    if kept is not None:
        yield kept


def spanning_links(points: DataFrame, id_col: str, cols: Sequence[str], neighbours: int = 2) -> DataFrame:
    """The minimum spanning tree ``(a, b, level)`` of mutual reachability; empty with ``neighbours`` points or fewer.

    A link's level is the largest of both points' distances to their ``neighbours``-th nearest other point and the
    distance between them. Links are searched within a radius that doubles until they hold all points together.
    """
    extent = points.agg(F.count("*").alias("_n"), *[(F.max(c) - F.min(c)).alias(c) for c in cols]).first()
    eps = max([float(extent[c] or 0.0) for c in cols] + [1e-9]) / 4.0
    core = knn_distance(points, id_col, cols, neighbours, eps).where("core_distance IS NOT NULL").checkpoint()
    wanted = extent["_n"] - 1 if extent["_n"] > neighbours else 0
    while True:
        links = _reach(points, id_col, cols, core, eps).where("a < b")
        tree = links.mapInPandas(lightest_links, links.schema).repartition(1).mapInPandas(lightest_links, links.schema).checkpoint()
        if tree.count() == wanted:
            return tree
        eps *= 2


def stable_groups(links: pd.DataFrame, smallest: int) -> dict:
    """Each point's chosen group, named by the group's smallest point, from the links of a spanning tree.

    The level is lowered from above the longest link. Parts with fewer than ``smallest`` points leave their group; a group with one larger
    part goes on as that part, and with several it ends and each is a new group. A group's stability adds up, over its
    points, the inverse level at which each leaves minus that at which the group began; groups inside another are
    kept only if theirs is greater in total. The group of all points is never chosen.
    """
    # Join the points from the shortest link up; all links of one level act at once.
    top, joined = {point: (0.0, [], [point]) for point in {*links["a"], *links["b"]}}, Joined()
    for level, same in links.sort_values("level").groupby("level"):
        parts: dict = {}
        for a, b in zip(same["a"], same["b"], strict=True):
            a, b = joined.find(a), joined.find(b)
            parts[a] = parts.pop(a, [a]) + parts.pop(b, [b])
            joined.merge(a, b)
        for name, members in parts.items():
            below = [top[member] for member in members]
            top[name] = (float(level), below, [point for part in below for point in part[2]])

    groups = []  # [part, level at birth, parent, stability]; parents come before their children
    waiting = [(top[joined.find(next(iter(top)))], math.inf, None)] if top else []
    while waiting:
        part, birth, parent = waiting.pop()
        number, gone = len(groups), []
        groups.append([part[2], parent, 0.0])
        while True:
            level, below, points = part
            large = [inner for inner in below if len(inner[2]) >= smallest] if level > 0 else []
            if len(large) != 1:
                gone += [level] * len(points)
                waiting += [(inner, level, number) for inner in large]
                break
            gone += [level] * (len(points) - len(large[0][2]))
            part = large[0]
        groups[number][2] = math.fsum((1 / level if level else math.inf) - 1 / birth for level in gone)

    inside: dict = {}
    for number in range(len(groups) - 1, 0, -1):
        _, parent, own = groups[number]
        chosen, total = inside.pop(number, ([], 0.0))
        if not (chosen and total > own):
            chosen, total = [number], own
        others, so_far = inside.get(parent, ([], 0.0))
        inside[parent] = (others + chosen, so_far + total)
    return {point: min(groups[number][0]) for number in inside.get(0, ([], 0.0))[0] for point in groups[number][0]}


def density_groups(points: DataFrame, id_col: str, cols: Sequence[str], neighbours: int = 2, smallest: int = 3) -> DataFrame:
    """``(id, cluster)`` of every point: the smallest id of its group, null for outliers."""
    def named(links: pd.DataFrame) -> pd.DataFrame:
        found = stable_groups(links, smallest)
        return pd.DataFrame({id_col: list(found), "cluster": list(found.values())}, dtype=object)

    kind = points.schema[id_col].dataType.simpleString()
    tree = spanning_links(points, id_col, cols, neighbours)
    groups = tree.groupBy().applyInPandas(named, f"{id_col} {kind}, cluster {kind}")
    return points.select(id_col).join(groups, id_col, "left")
