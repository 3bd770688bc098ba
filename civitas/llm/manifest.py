"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each row.

Rows are leaves. The leaves of a group (say, a language) stand in order and are joined in runs until one node is left;
the last nodes of all groups are joined likewise into the root. Every node is labelled with the interval of leaf ranks
that it covers, so its ancestors are the nodes whose intervals contain its own, and its siblings are what remains of
its parent's interval without it. No tree is walked from the top: blocks of ``BLOCK_LEVELS`` levels are folded in one
task each, and what lies above a block is attached by one join on level and interval.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents, settled
from civitas.operators.relational import exclusive_running_sum

#: Levels that one task folds at once: with pairs, a block holds 4,096 nodes at most.
BLOCK_LEVELS = 12
NODE = ["tree", "size", "level", "first", "last", "digest"]
ADDED = ["subroot", "root", "proof_sha256", "folded_root", "verified"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_runs(digests: list[str], fanout: int) -> list[str]:
    return [digest("".join(digests[i : i + fanout])) for i in range(0, len(digests), fanout)]


def width(fanout: int, level: Column) -> Column:
    """Leaves below a full node of ``level``, exact for all levels that 64 bits hold."""
    powers = []
    while fanout ** len(powers) < 1 << 63:
        powers.append(fanout ** len(powers))
    return F.element_at(F.array(*[F.lit(p).cast("long") for p in powers]), level + 1)


def part(place: str, size: Column) -> Column:
    """In which interval of ``size`` leaves a rank lies."""
    return F.call_function("div", F.col(place), size)


def climb(nodes: DataFrame, fanout: int, level: int, every: bool) -> DataFrame:
    """Nodes above ``nodes``, which lie on ``level``: up to ``BLOCK_LEVELS`` levels more, or fewer where a tree ends.

    ``every`` returns all new nodes, otherwise only the highest of each block.
    """
    def fold(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("first")
        tree, size, start = block["tree"].iloc[0], int(block["size"].iloc[0]), int(block["first"].iloc[0])
        row, span, at, found = block["digest"].tolist(), fanout**level, level, []
        while span < size and at < level + BLOCK_LEVELS:
            row, span, at = joined_runs(row, fanout), span * fanout, at + 1
            made = [(tree, size, at, start + i * span, min(start + (i + 1) * span, size) - 1, own) for i, own in enumerate(row)]
            found = found + made if every else made
        return pd.DataFrame(found, columns=NODE)

    blocks = nodes.withColumn("block", part("first", F.lit(fanout ** (level + BLOCK_LEVELS)).cast("long")))
    return blocks.groupBy("tree", "block").applyInPandas(fold, "tree string, size long, level int, first long, last long, digest string")


def climb_all(nodes: DataFrame, fanout: int, level: int, largest: int, every: bool = True) -> DataFrame:
    """``nodes`` of one level and all nodes above them (in the lowest block only the highest, unless ``every``)."""
    found = nodes if every else nodes.limit(0)
    while fanout**level < largest:
        above = settled(climb(nodes.where(F.col("size") > fanout**level), fanout, level, every))
        found, level, every = found.unionByName(above), level + BLOCK_LEVELS, True
        nodes = above.where(F.col("level") == level)
    return found


def with_siblings(nodes: DataFrame, others: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with ``path``: the siblings of each node and of all its ancestors, lowest level first.

    A step of the path holds the digests ``before`` and ``after`` the ancestor: the nodes of its level within its
    parent's interval that don't contain it.
    """
    levels = F.filter(F.sequence("level", F.lit(62)), lambda level: width(fanout, F.least(level, F.lit(30))) < F.col("size"))
    asked = nodes.select("tree", "first", "last", F.explode(levels).alias("level"))
    bucket = part("first", width(fanout, F.col("level") + 1))
    asked = asked.withColumn("parent", bucket)
    near = others.select("tree", "level", bucket.alias("parent"), F.col("first").alias("_first"), F.col("last").alias("_last"), "digest")
    # Also a node without siblings is joined with itself here, so that its level keeps a step, an empty one.
    beside = asked.join(near, ["tree", "level", "parent"])

    def side(apart: Column) -> Column:
        own = F.array_sort(F.collect_list(F.when(apart, F.struct("_first", "digest"))))
        return F.array_join(F.transform(own, lambda x: x["digest"]), "")

    steps = beside.groupBy("tree", "first", "level").agg(side(F.col("_last") < F.col("first")).alias("before"), side(F.col("_first") > F.col("last")).alias("after"))
    paths = steps.groupBy("tree", "first").agg(F.array_sort(F.collect_list(F.struct("level", "before", "after"))).alias("path"))
    return nodes.join(paths, ["tree", "first"], "left").withColumn("path", F.coalesce("path", F.expr("array()").cast(paths.schema["path"].dataType)))


def fold_path(start: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a digest leads to with its siblings."""
    for before, after in path:
        start = digest(before + start + after)
    return start


def as_leaves(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with the labels of leaves: their rank in their ``tree``, by ``order``, and the leaves of that tree."""
    ranked = exclusive_running_sum(rows, ["tree", *order], F.lit(1), "_at").drop("_order")
    trees = ranked.groupBy("tree").agg(F.min("_at").alias("_from"), F.count("*").alias("size"))
    rank = (F.col("_at") - F.col("_from")).cast("long")
    return ranked.join(trees, "tree").withColumns({"level": F.lit(0), "first": rank, "last": rank}).drop("_at", "_from")


def top_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where("first = 0 AND last = size - 1").groupBy("tree").agg(F.min_by("digest", "level").alias("digest"))


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", claimed: str | None = None, fanout: int = 2) -> DataFrame:
    """``rows``, which hold a digest each in column ``leaf``, with their place in the Merkle tree.

    Adds ``subroot`` (of the row's group), ``root``, ``proof_sha256`` (the digest of all siblings from the leaf to the
    root), ``folded_root`` (where the digest in column ``claimed``, by default the leaf, leads with the leaf's
    siblings) and ``verified``. Leaves stand by ascending key, null first and equal keys by digest; groups stand by
    their text in UTF-8, null first. Repeated rows are leaves of their own, columns named like the new ones are
    replaced, and an empty table gives an empty result.
    """
    # A null group comes before every text, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = F.struct(*[c for c in rows.columns if c not in ADDED])
    own = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.col(claimed or leaf).alias("claimed"), F.col(key).alias("key"), row.alias("row"))
    leaves = settled(as_leaves(own, F.asc_nulls_first("key"), "digest", "claimed"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = climb_all(leaves.select(*NODE), fanout, 0, largest, every=False).unionByName(leaves.where("size = 1").select(*NODE))

    groups = settled(as_leaves(top_nodes(nodes).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group"))
    over = climb_all(groups.select(*NODE), fanout, 0, groups.count())
    over = with_siblings(groups, over, fanout).join(top_nodes(over).select("tree", F.col("digest").alias("root")), "tree")
    over = over.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("over"))

    # The highest nodes of the lowest blocks: one for each block of leaves.
    lowest = nodes.where((F.col("level") == BLOCK_LEVELS) | (F.col("level") < BLOCK_LEVELS) & (F.col("first") == 0))
    block = part("first", F.lit(fanout**BLOCK_LEVELS).cast("long"))
    above = with_siblings(lowest, nodes, fanout).join(over, "tree").select(F.col("tree").alias("tree"), block.alias("block"), "subroot", "root", F.concat("path", "over").alias("path"))
    row_type = leaves.schema["row"].dataType
    fields = pa.schema([(name, pa.string()) for name in ("subroot", "root", "proof_sha256", "folded_root")])

    def prove(block: pa.Table, ancestors: pa.Table) -> pa.Table:
        block, top = block.sort_by("first"), ancestors.to_pylist()[0]
        layers, size = [block["digest"].to_pylist()], block["size"][0].as_py()
        while len(layers) <= BLOCK_LEVELS and fanout ** (len(layers) - 1) < size:
            layers.append(joined_runs(layers[-1], fanout))
        upper, made = [(step["before"], step["after"]) for step in top["path"]], []
        for place, claim in enumerate(block["claimed"].to_pylist()):
            path = []
            for layer in layers[:-1]:
                start = place - place % fanout
                path.append(("".join(layer[start:place]), "".join(layer[place + 1 : start + fanout])))
                place //= fanout
            path += upper
            made.append((top["subroot"], top["root"], digest("".join(before + after for before, after in path)), fold_path(claim, path)))
        columns = [pa.array(values, pa.string()) for values in zip(*made, strict=True)]
        return pa.Table.from_arrays([block["row"], *columns], names=["row", *fields.names])

    found = leaves.withColumn("block", block).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    found = found.applyInArrow(prove, f"row {row_type.simpleString()}, " + ", ".join(f"{name} string" for name in fields.names))
    return found.select("row.*", *fields.names, (F.col("folded_root") == F.col("root")).alias("verified"))


def manifest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, checked against a copy in which every seventh document (by the
    checksum of its id) claims one character more than it has."""
    docs = documents(spark, data_dir)
    before, text = [F.col(c) for c in ("doc_id", "source", "lang")], F.col("text")
    leaf = leaf_digest(*before, F.col("n_chars"), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claim = F.when(changed, leaf_digest(*before, F.col("n_chars") + 1, text)).otherwise(leaf)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), claim.alias("claim"))
    return build_manifest(leaves, "lang", "doc_id", claimed="claim").drop("lang", "claim")
