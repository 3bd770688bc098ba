"""Contributions of features against the mean over all orders in which they become known."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from civitas.operators import learning as L
from civitas.operators.attribution import Tree, attribute, saved_trees
from civitas.plans.models import explained, save_model


def plain_value(nodes: dict, row: list, known: tuple, at: int = 0) -> float:
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, sides = node["split"]["featureIndex"], (node["leftChild"], node["rightChild"])
    if feature in known:
        return plain_value(nodes, row, known, sides[row[feature] > node["split"]["leftCategoriesOrThreshold"][0]])
    return sum(nodes[side]["rawCount"] / node["rawCount"] * plain_value(nodes, row, known, side) for side in sides)


def test_contributions_equal_the_mean_over_all_orders(spark, scratch):
    features = L.CLASSIFIER_FEATURES
    # Two features never vary, so no tree asks about them.
    values = [(F.pmod(F.xxhash64("id", F.lit(f)), F.lit(6)) if i < 6 else F.lit(3)).cast("double").alias(f) for i, f in enumerate(features)]
    rows = spark.range(600).select(F.col("id").alias("row_id"), *values)
    rows = rows.withColumn("bottleneck", ((F.col(features[0]) > 2) != (F.col(features[1]) * F.col(features[2]) > F.col(features[3]) + 4)).cast("int"))
    model = L.fit(L.classifier("boosted_trees", maxIter=3, maxDepth=4), rows, features, "bottleneck")
    version = save_model(model, spark.createDataFrame([("area", "A", 0)], "dictionary string, value string, code int"), scratch)
    path = f"{version}/model"
    trees = saved_trees(spark, path)
    got = explained(rows.where("row_id < 4"), PipelineModel.load(path), trees).collect()
    assert len(got) == 4 * len(features)

    nodes, weights = {}, {r[0]: r[2] for r in spark.read.parquet(f"{path}/stages/*/treesMetadata").collect()}
    for r in spark.read.parquet(f"{path}/stages/*/data").collect():
        nodes.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"].asDict(recursive=True)
    for number in range(4):
        mine = {r["feature"]: r for r in got if r["row_id"] == number}
        row = [mine[f]["value"] for f in features]
        assert mine[features[0]]["base"] + sum(r["contribution"] for r in mine.values()) == pytest.approx(mine[features[0]]["log_odds"])
        assert mine[features[6]]["contribution"] == mine[features[7]]["contribution"] == 0
        expected, orders = dict.fromkeys(range(6), 0.0), list(permutations(range(6)))
        value = {}
        for order in orders:
            for i, feature in enumerate(order):
                for known in (frozenset(order[:i]), frozenset(order[: i + 1])):
                    if known not in value:
                        value[known] = 2 * sum(weights[t] * plain_value(nodes[t], row, known) for t in nodes)
                expected[feature] += (value[frozenset(order[: i + 1])] - value[frozenset(order[:i])]) / len(orders)
        for feature, contribution in expected.items():
            assert mine[features[feature]]["contribution"] == pytest.approx(contribution, abs=1e-9)
    assert attribute(rows.limit(0), trees, features).count() == 0


def test_rows_are_compared_with_the_cuts_and_not_with_every_leaf():
    class Counted(np.ndarray):
        comparisons = 0

        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            Counted.comparisons += ufunc in (np.greater, np.less_equal, np.less, np.greater_equal)
            return getattr(ufunc, method)(*[np.asarray(i) for i in inputs], **kwargs)

    # Leaves (..1], (1..2], (2..3] and so on of one feature: its contribution is the leaf's value less the mean.
    cuts = np.arange(1.0, 32.0)
    low, high = np.append(-np.inf, cuts)[:, None], np.append(cuts, np.inf)[:, None]
    tree = Tree([0], low, high, np.full((32, 1), 1 / 32), np.arange(32.0))
    rows = np.array([[0.5], [1.0], [1.5], [31.0], [31.5]])
    assert tree.contributions(rows.view(Counted))[:, 0] == pytest.approx(np.array([0, 0, 1, 30, 31]) - 15.5)
    assert Counted.comparisons == 0
