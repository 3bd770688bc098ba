"""Toxicity and language models by their accuracy on documents they have not learned from."""

from __future__ import annotations

import random

import numpy as np

from civitas.llm import language, toxicity
from civitas.llm.common import documents


def test_toxicity_on_held_out_labels(spark, sf001):
    got = toxicity.score_documents(spark, sf001).toPandas()
    labels = documents(spark, sf001, "labels").toPandas()
    assert len(got) == documents(spark, sf001).count() and got["score"].between(0, 1).all()
    held_out = got[got["held_out"]].merge(labels, on="doc_id")
    wrong = held_out["predicted"] != held_out["toxic"]
    assert wrong.mean() < 0.06 and not wrong[held_out["toxic"] == 0].any()


def test_index_finds_the_nearest_examples():
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(500):
        own = np.sort(rng.choice(40, rng.integers(1, 8), replace=False))
        weights = rng.integers(1, 4, len(own)).astype(float)
        vectors.append((own, weights / np.sqrt((weights**2).sum())))
    dense = np.zeros((500, 40))
    for row, (own, weights) in zip(dense, vectors, strict=True):
        row[own] = weights
    index = toxicity.ExampleIndex.build(vectors, 40)
    for i in range(0, 500, 7):
        numbers, cosines = index.nearest(*vectors[i], k=10, without=i)
        scores = dense @ dense[i]
        scores[i] = 0
        assert np.allclose(np.sort(scores)[::-1][:10], cosines) and np.allclose(scores[numbers], cosines)


def test_terms_are_counted_as_words_and_beginnings():
    counter = toxicity.TermCounter(["mad ", "mad", "madm"])
    assert dict(counter.count("Mad madman, nomad mad.")) == {0: 2, 1: 3, 2: 1}
    assert not counter.count(None) and not toxicity.TermCounter([]).count("x")


def test_calibration_never_falls():
    rng = random.Random(1)
    votes = np.array([rng.random() for _ in range(300)])
    points, values = toxicity.rising(votes, (votes + [rng.gauss(0, 0.3) for _ in votes] > 0.5).astype(float))
    assert (np.diff(points) >= 0).all() and (np.diff(values) >= 0).all()


def test_toxicity_of_odd_rows(spark):
    # Invented insults; repeated labels, nulls and a column named like a result.
    docs = spark.createDataFrame([(i, f"you mudbrain {i}" if i % 4 == 0 else f"fine day {i}", "s") for i in range(200)] + [(900, None, "s"), (901, "", "s")], "doc_id long, text string, score string")
    labels = docs.selectExpr("doc_id", "int(text LIKE '%mudbrain%') AS toxic").unionAll(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 152
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_rare_insults_are_learned_from_all_labels(spark):
    # Invented insults, more than a thousand terms, each in six of many labelled texts.
    rng = random.Random(3)
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(300)]
    rows = [(i, f"you {insults[i % 300]} {i}" if i < 1800 else f"you fine day {i}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 1800) AS toxic"), examples=500)
    got = toxicity.score_toxicity(docs, model).where("predicted = 1").selectExpr("count(*)", "max(doc_id)").first()
    assert tuple(got) == (1800, 1799)


def test_language_of_held_out_documents(spark, sf001):
    got = language.identify_document_languages(spark, sf001).toPandas()
    known = documents(spark, sf001).select("doc_id", "lang").toPandas()
    held_out = got[got["held_out"]].merge(known, on="doc_id")
    assert len(got) == len(known) and got["score"].between(0, 1).all()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97


def test_language_of_odd_rows(spark):
    texts = ["der die und ist nicht", "the and that is not", "le la et est pas"]
    rows = [(i, f"{texts[i % 3]} {i}", ["de", "en", "fr"][i % 3], 0.5) for i in range(90)]
    docs = spark.createDataFrame(rows + [(100, None, "en", 0.5), (101, "12 !", None, 0.5), (102, "and that " * 300_000, None, 0.5)], "doc_id long, text string, lang string, score double")
    model = language.fit_languages(docs)
    got = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] for i in range(90))
    assert [got[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "en"]
    empty = language.fit_languages(docs.limit(0))
    assert language.identify_languages(docs.limit(3), empty).first()["lang_pred"] == "und"


def test_long_texts_have_the_features_of_their_parts(monkeypatch):
    texts = ["a", "a" + " 1" * 9, "1 " * 9 + "b", "Some words of a text", "abcdefgh"]
    whole = [language.profile(text) for text in texts]
    assert all(profile.any() for profile in whole)
    for step in (2, 3, 4, 7):
        monkeypatch.setattr(language, "STEP", step)
        assert all(np.array_equal(language.profile(text), profile) for text, profile in zip(texts, whole, strict=True))
