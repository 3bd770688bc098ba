"""Approximate and exact vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from civitas.llm import hilbert, topk
from civitas.llm.common import documents


def brute_force(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> tuple[list, list]:
    scores = vectors @ vectors[ids == query][0]
    order = np.lexsort((ids, -scores))
    order = order[ids[order] != query][:k]
    return ids[order].tolist(), scores[order].tolist()


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_of_the_curves(spark, sf001):
    table = documents(spark, sf001, "embeddings").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    got = hilbert.search_embeddings(spark, sf001).toPandas()
    found = 0
    for query, own in got.groupby("query_id"):
        assert own["rank"].sort_values().tolist() == list(range(1, 21))
        found += len(set(own["vec_id"]) & set(brute_force(ids, vectors, query, 20)[0]))
    assert found >= 0.9 * 20 * (ids % 20 == 0).sum()


def test_exact_search_equals_brute_force(spark, sf001):
    table = documents(spark, sf001, "embeddings").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.floor(np.stack(table["embedding"]).astype(float) * 1024).astype(int)
    got = topk.search_scaled_embeddings(spark, sf001).toPandas().sort_values(["query_id", "rank"])
    for query in ids[ids % 100 == 0]:
        own = got[got["query_id"] == query]
        assert (own["vec_id"].tolist(), own["score"].tolist()) == brute_force(ids, vectors, query, 10)


@pytest.mark.parametrize("size", [12, 20, 150])
def test_small_tables_are_searched_whole(spark, size):
    ids, vectors = np.arange(size), np.random.default_rng(size).normal(size=(size, 8))
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    got = hilbert.nearest_neighbours(rows, rows.where("vec_id = 0"), 20).toPandas().sort_values("rank")
    assert got["vec_id"].tolist() == brute_force(ids, vectors, 0, 20)[0]


@pytest.mark.parametrize("search", [hilbert.nearest_neighbours, topk.exact_top_k])
def test_copies_nulls_and_few_rows(spark, search):
    kind = "double" if search is hilbert.nearest_neighbours else "long"
    nothing = [(900, None), (901, []), (902, [1, 2, 3])]
    number = float if kind == "double" else int
    rows = [(i, [number(1), number(i % 2)]) for i in range(300)] + [(i, v and [number(x) for x in v]) for i, v in nothing]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    got = search(table, table.where("vec_id IN (1, 299, 900)"), 3, "vec_id", "embedding").toPandas().sort_values(["query_id", "rank"])
    assert got["vec_id"].tolist() == [3, 5, 7, 1, 3, 5]
    few = table.where("vec_id < 2")
    assert search(few, few, 3, "vec_id", "embedding").count() == 2
    assert search(table.limit(0), table, 3, "vec_id", "embedding").count() == 0
