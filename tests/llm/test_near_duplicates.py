"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from civitas.llm import simhash
from civitas.llm.common import documents


def slow_fingerprint(text: str | None, n: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(ids: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= bits
    groups = ids.copy()
    while True:
        new = np.array([groups[row].min() for row in near])
        if (new == groups).all():
            return groups
        groups = new


def test_fingerprints():
    for text in (None, "", " \n", "One", "one TWO", "a b c", "É É é x\x0by z " * 9, "a b a b a b a b"):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_spark_hashes_shingles_alike(spark):
    got = spark.sql("SELECT xxhash64('a b c')").first()[0]
    assert got % (1 << 64) == xxhash.xxh64_intdigest(b"a b c", 42)


def test_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    values = list({rng.getrandbits(12) for _ in range(600)})
    tree = simhash.BKTree()
    for i, value in enumerate(values):
        assert sorted(tree.add(value, 2)) == sorted(v for v in values[:i] if (v ^ value).bit_count() <= 2)


def test_groups_equal_those_of_all_pairs(spark, sf001):
    got = simhash.group_near_duplicates(spark, sf001).toPandas()
    prints = np.array([int(f, 16) for f in got["fingerprint"]], dtype=np.uint64)
    assert (slow_groups(got["doc_id"].to_numpy(), prints, 2) == got["component_id"]).all()
    texts = {r["doc_id"]: r["text"] for r in documents(spark, sf001).limit(20).collect()}
    assert all(int(f, 16) == slow_fingerprint(texts[d]) for d, f in zip(got["doc_id"], got["fingerprint"], strict=True) if d in texts)


def test_long_chains_are_one_group(spark):
    rng = random.Random(2)
    value, chain = rng.getrandbits(64), []
    for _ in range(150):
        chain.append(value)
        value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    apart = [rng.getrandbits(64) for _ in range(50)]
    values = np.array(chain + apart, dtype=np.uint64)
    rows = [(int(v),) for v in np.unique(values).view(np.int64)]
    links = simhash.links_within(spark.createDataFrame(rows, "fingerprint long"), 2)
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    want = slow_groups(np.arange(len(values)), values, 2)
    named = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(named, want.tolist(), strict=True))) == len(set(named)) == len(set(want.tolist()))


def test_one_row_of_each_group_stays(spark):
    # Invented rows: copies, an id that comes twice, null and empty texts, a column named like a result.
    rows = [(3, "a b c d", 1), (1, "A b c d", 2), (2, "x y z", 3), (2, "x y z", 3), (5, None, 4), (6, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    # Invented rows: texts without an id and texts that share one, with copies of some.
    rows = [(None, "a b c d"), (None, "k l m n"), (None, "k l m n"), (7, "x y z"), (7, "q r s t"), (8, "q r s t"), (7, "A b c d"), (7, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in simhash.one_per_group(docs).collect()}
    assert got == {(None, "k l m n"), (7, "x y z"), (7, "q r s t"), (7, "A b c d")}
    assert simhash.one_per_group(docs).count() == 4
