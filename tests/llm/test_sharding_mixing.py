"""Shards and mixes against their definitions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from civitas.llm import mixing, sharding
from civitas.llm.common import documents


def shards(spark, rows, **options):
    df = spark.createDataFrame(rows, "id long, size long, key long")
    return sharding.assign_shards(df, "key", "size", "id", **options).toPandas()


def test_shards_are_near_equal_and_slots_gapless(spark, sf001):
    got = sharding.shard_documents(spark, sf001).toPandas()
    assert len(got) == documents(spark, sf001).count() == got["doc_id"].nunique()
    by = got.groupby("shard").agg(size=("size", "sum"), rows=("slot", "count"), last=("slot", "max"), distinct=("slot", "nunique"))
    assert set(by.index) == set(range(40))
    assert (by["size"] - by["size"].mean()).abs().max() <= got["size"].max()
    assert (by["last"] + 1 == by["rows"]).all() and (by["distinct"] == by["rows"]).all()


def test_one_key_with_a_third_of_all_rows_is_split(spark):
    rows = [(i, 100, 7 if i % 3 == 0 else i * 1_000_003) for i in range(6000)]
    got = shards(spark, rows, shards=10)
    by = got.groupby("shard")["size"].sum()
    assert len(by) == 10 and by.max() <= 1.1 * by.mean()
    assert got.loc[got["key"] == 7, "shard"].nunique() >= 3


def test_shards_of_few_repeated_and_no_rows(spark):
    assert shards(spark, []).empty
    got = shards(spark, [(1, 5, 1), (1, 5, 1), (1, 5, 1)], shards=2)
    assert len(got) == 3 and not got.duplicated(["shard", "slot"]).any()


def shared_out(sizes: list[int], weights=(3, 1, 2), share=1.5, most=2.0) -> list[float]:
    """The targets by resharing the excess over and over."""
    full, targets = set(), [0.0] * len(sizes)
    while True:
        left = share * sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(weights[i % len(weights)] for i in range(len(sizes)) if i not in full)
        targets = [most * s if i in full else left * weights[i % len(weights)] / weight for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and targets[i] > most * s}
        if not over:
            return targets
        full |= over


def test_targets_follow_the_weights_up_to_the_limit(spark):
    for sizes in ([100, 5, 7, 900, 0, 60], [10], [10, 10, 10], [1, 10_000]):
        df = spark.createDataFrame([(f"s{i}" if i else "S", n) for i, n in enumerate(sizes)], "source string, source_size long")
        got = [r["target"] for r in mixing.source_targets(df).orderBy("source").collect()]
        assert all(abs(a - b) < 1e-6 for a, b in zip(got, shared_out(sizes), strict=True))


def test_taken_words_meet_the_targets(spark, sf001):
    got = mixing.mix_documents(spark, sf001).toPandas()
    source = documents(spark, sf001).select("doc_id", "source").toPandas()
    by = got.merge(source, on="doc_id").groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"), stated=("source_size", "first"))
    assert (by["size"] == by["stated"]).all()
    assert (by["taken"] - by["target"]).abs().max() <= 0.5
    assert (got["taken"] <= 2 * got["size"]).all()


def test_mixed_texts_hold_the_words_taken(spark):
    # Invented texts: odd white space, a null text, a null source, an empty text.
    rows = [(i, f" a{i}\tb  c\nd{i} e ", "x" if i % 4 else None, 1) for i in range(40)] + [(40, None, "x", 2), (41, "", "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert abs(words - 1.5 * 40 * 5) <= 2
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all((r["text"] or "") == (whole[r["doc_id"]] or "")[: len(r["text"] or "")] for r in mixed.collect())
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


def test_word_count(spark):
    texts = pd.DataFrame({"t": [None, "", " \t\n", "a b", "a b c\x0bd", "é"]})
    got = spark.createDataFrame(texts, "t string").select(mixing.word_count(F.col("t"))).toPandas().iloc[:, 0].tolist()
    assert got == [0, 0, 0, 2, 3, 1]
