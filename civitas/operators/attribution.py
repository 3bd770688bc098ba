"""Why a tree ensemble predicts what it does: exact Shapley values of each feature for each row.

A leaf is a box: bounds for every feature that its path asks about. With some features known, the leaf counts if the row
lies within their bounds, times the share of train rows that took the path's branch at every split on an unknown one. So
what a leaf contributes depends only on which of its bounds hold, and a small table for each tree answers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Tree:
    """The leaves of a tree: ``low`` < value <= ``high`` for each of the features ``used``, the ``share`` of train rows
    that stayed on the path at the splits on each, and the weighted prediction."""

    used: list[int]
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: dict[int, dict], weight: float) -> Tree:
        """``nodes``: by id, each with ``leftChild`` (-1 in a leaf), ``rightChild``, ``split``, ``impurityStats`` (the weight of its
        train rows first) and ``prediction``."""
        used = sorted({node["split"]["featureIndex"] for node in nodes.values() if node["leftChild"] >= 0})
        size = len(used)
        leaves, waiting = [], [(0, np.full(size, -np.inf), np.full(size, np.inf), np.ones(size))]
        while waiting:
            number, low, high, share = waiting.pop()
            node = nodes[number]
            if node["leftChild"] < 0:
                leaves.append((low, high, share, weight * node["prediction"]))
                continue
            at, threshold = used.index(node["split"]["featureIndex"]), node["split"]["leftCategoriesOrThreshold"][0]
            for child, is_left in ((node["leftChild"], True), (node["rightChild"], False)):
                bounds = low.copy(), high.copy(), share.copy()
                if is_left:
                    bounds[1][at] = min(high[at], threshold)
                else:
                    bounds[0][at] = max(low[at], threshold)
                bounds[2][at] *= nodes[child]["impurityStats"][0] / node["impurityStats"][0]
                waiting.append((child, *bounds))
        return cls(used, *(np.array(column) for column in zip(*leaves, strict=True)))

    @property
    def expected(self) -> float:
        """The mean prediction with no feature known."""
        return float(self.value @ self.share.prod(axis=1))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """A row per row and a column per feature of ``used``."""
        size = len(self.used)
        bits = 1 << np.arange(size)
        known = (np.arange(1 << size)[:, None] & bits) > 0
        unknown = np.where(known[None], 1.0, self.share[:, None]).prod(axis=2) * self.value[:, None]
        table = (unknown @ order_weights(size)).reshape(len(self.value), 1 << size, size)
        # Which bounds hold depends only on the cuts that a value lies between; so each value is compared with the cuts alone.
        holds = np.zeros((len(self.value), len(rows)), dtype=np.min_scalar_type((1 << size) - 1))
        for at, feature in enumerate(self.used):
            cuts = np.unique([self.low[:, at], self.high[:, at]])
            passed = np.arange(len(cuts) + 1)
            inside = (np.searchsorted(cuts, self.low[:, at])[:, None] < passed) & (passed <= np.searchsorted(cuts, self.high[:, at])[:, None])
            holds |= np.take((inside * bits[at]).astype(holds.dtype), np.searchsorted(cuts, rows[:, feature]), axis=1)
        out = np.zeros((len(rows), size))
        for answers, held in zip(table, holds, strict=True):
            out += np.take(answers, held, axis=0)
        return out


@lru_cache(maxsize=None)
def order_weights(size: int) -> np.ndarray:
    """How the values of a leaf with each set of features known (rows) add up to each feature's contribution, for each
    set of bounds that hold (columns: set, feature). A leaf with a known feature outside its bounds counts nothing."""
    sets = np.arange(1 << size)
    holds = (sets[:, None] & ~sets[None, :]) == 0
    count = np.array([bin(s).count("1") for s in sets])
    weights = np.zeros((1 << size, 1 << size, size))
    for feature in range(size):
        inside = (sets >> feature & 1) > 0
        joined = [factorial(n - 1) * factorial(size - n) / factorial(size) if n else 0.0 for n in count]
        before = [-factorial(n) * factorial(size - n - 1) / factorial(size) if n < size else 0.0 for n in count]
        weights[:, :, feature] = np.where(holds, np.where(inside, joined, before)[:, None], 0.0)
    return weights.reshape(1 << size, -1)


def saved_trees(spark: SparkSession, path: str) -> list[Tree]:
    """The trees of the ensemble in a saved pipeline; splits must be on plain numbers.

    They reach the driver, as they do when the model is loaded: their size depends on the model's parameters alone.
    """
    weights = {row[0]: row[2] for row in spark.read.parquet(f"{path}/stages/*/treesMetadata").collect()}
    nodes: dict[int, dict[int, dict]] = {number: {} for number in sorted(weights)}
    for row in spark.read.parquet(f"{path}/stages/*/data").collect():
        nodes[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"].asDict(recursive=True)
    return [Tree.from_nodes(tree, weights[number]) for number, tree in nodes.items()]


def attribute(rows: DataFrame, trees: Sequence[Tree], features: Sequence[str], name: str = "contributions") -> DataFrame:
    """``rows`` with the array ``name``: the contribution of each of ``features`` to the sum of the trees.

    They add up to that sum less its mean (``expected`` of all trees); a feature that no tree asks about gets 0. No
    feature may be null. Memory in a task: a table of 2 ** features entries for each leaf of one tree.
    """
    shared = rows.sparkSession.sparkContext.broadcast(list(trees))

    @F.pandas_udf("array<double>")
    def contributed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.array(batch.tolist(), dtype=np.float64).reshape(-1, len(features))
            # Rows of equal values are explained once.
            distinct, at = np.unique(values, axis=0, return_inverse=True)
            out = np.zeros(distinct.shape)
            for tree in shared.value:
                if tree.used:
                    out[:, tree.used] += tree.contributions(distinct)
            yield pd.Series([*out[at.reshape(-1)]], index=batch.index, dtype=object)

    return rows.withColumn(name, contributed(F.array(*[F.col(f).cast("double") for f in features])))
