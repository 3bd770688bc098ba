"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from civitas.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree, and for each leaf the digests before and after it on every level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, below = [], []
        for i in range(0, len(digests), fanout):
            run = digests[i : i + fanout]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
            above.append(sha("".join(run)))
            below.append(sum(members[i : i + fanout], []))
        digests, members = above, below
    return digests[0], paths


def plain_manifest(rows, fanout: int) -> list[tuple]:
    """(group, key, leaf, subroot, root, proof) of rows (group, key, leaf)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups]
    trees = [plain_tree([r[2] for r in own], fanout) for own in members]
    root, tops = plain_tree([tree[0] for tree in trees], fanout)
    return [
        (*row, tree[0], root, sha("".join(a + b for a, b in path + top)))
        for own, tree, top in zip(members, trees, tops, strict=True) for row, path in zip(own, tree[1], strict=True)
    ]


@pytest.mark.parametrize(("fanout", "levels"), [(2, 12), (2, 2), (3, 1)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, levels):
    """Low blocks make the join of ancestors reach over several layers of blocks."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 37, "é": 5, "en": 16, "z": 1}
    rows = [(group, key, sha(f"{group}{key}")) for group, size in sizes.items() for key in range(size)]
    rows += [("de", None, sha("no key")), ("de", 3, sha("again")), ("de", 3, sha("again"))]
    got = manifest.build_manifest(spark.createDataFrame(rows, "g string, k long, leaf string"), "g", "k", fanout=fanout).collect()
    assert all(row["verified"] and row["folded_root"] == row["root"] for row in got)
    key = repr
    assert sorted((tuple(row)[:6] for row in got), key=key) == sorted(plain_manifest(rows, fanout), key=key)


def test_a_changed_leaf_is_found(spark):
    rows = [(n, "a" if n % 3 else "b", sha(str(n)), sha(str(n + (n == 5)))) for n in range(20)]
    rows = spark.createDataFrame(rows, "k long, tree string, leaf string, root string")
    got = manifest.build_manifest(rows.withColumnRenamed("root", "seen"), "tree", "k", claimed="seen")
    assert [row["k"] for row in got.where("NOT verified").collect()] == [5]


def test_leaf_digest_parts_values_and_nulls(spark):
    rows = spark.createDataFrame([(1, "é:", None), (12, None, "")], "a long, b string, c string")
    got = [row[0] for row in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("1:13:é:-"), sha("2:12-0:")]


def test_an_empty_table_gives_an_empty_manifest(spark):
    rows = spark.createDataFrame([], "k long, g string, leaf string")
    got = manifest.build_manifest(rows, "g", "k")
    assert got.columns == ["k", "g", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert got.count() == 0
