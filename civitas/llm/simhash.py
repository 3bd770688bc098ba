"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. Fingerprints within a
few bits of each other are linked and groups are the connected components of the links. The distinct
fingerprints are sharded by equal bit blocks: two that differ in at most r bits agree in at least two of r + 2
blocks, so each pair within reach meets in a shard. Every shard grows its own BK-tree, in the task that reads
it, and a search follows only the edges that can lead within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents, settled

SHINGLE_WORDS, MAX_BITS = 3, 2
HASH_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 if it is null or has no word.

    Words are split at ASCII white space and A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle. A bit is set if more than half of the shingle hashes have it; repeated shingles count each time.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(words, len(parts)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(stops), 65_536):
        part = stops[first : first + 65_536]
        hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts[first:], part, strict=False)), dtype="<u8", count=len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<u8")[0])


class BKTree:
    """Integers under Hamming distance; a child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the values within ``radius`` that were there before."""
        if self.root is None:
            self.root = [value, {}]
            return []
        near, waiting = [], [self.root]
        while waiting:
            other, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(other)
            waiting += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = self.root
        while (distance := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = [value, {}]
        return near


def shard_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) that connect the fingerprints of each shard; the input is sorted by shard.

    A link between two fingerprints that the shard has joined already is left out, so there are fewer links
    than fingerprints. Memory holds one shard's tree.
    """
    shard, tree, group = None, None, {}

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    last = None
    for batch in batches:
        links = []
        for key, value in zip(zip(batch["block"].tolist(), batch["bits"].tolist(), strict=True), batch["fingerprint"].tolist(), strict=True):
            if key != shard:
                shard, tree, last = key, None, value
                continue
            if tree is None:
                tree, group = BKTree(), {last: last}
                tree.add(last & 0xFFFFFFFFFFFFFFFF, radius)
            group[value] = value
            for other in tree.add(value & 0xFFFFFFFFFFFFFFFF, radius):
                other = other - (1 << 64) if other >> 63 else other
                if (a := top(value)) != (b := top(other)):
                    group[a] = b
                    links.append((value, other))
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_within(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs of distinct values within ``radius`` bits."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("block", "bits")
    return (
        fingerprints.select("fingerprint", shards)
        .repartition("block", "bits").sortWithinPartitions("block", "bits")
        .mapInPandas(lambda batches: shard_links(batches, radius), "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node that it reaches.

    Rounds of two steps hang each node's larger neighbours, then its smaller ones, on the smallest; they end
    when every node hangs on its root. The number of rounds grows with the logarithm of the longest chain.
    """
    pairs = settled(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        larger = both.join(larger, "node").where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near")).distinct()
        smaller = larger.groupBy("node").agg(F.min("near").alias("root"))
        pairs = settled(
            larger.join(smaller, "node").select(F.col("near").alias("node"), F.col("root").alias("near"))
            .union(smaller.select("node", F.col("root").alias("near"))).where("node <> near").distinct()
        )
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if now == before:
            return pairs.select("node", F.col("near").alias("root"))
        before = now


def marked_rows(docs: DataFrame, id_column: str, text: str, words: int) -> DataFrame:
    """(_id, _text, fingerprint) for every row of ``docs``; ``_text`` is a hash of the whole text."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return settled(docs.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_text"), hashed(text).alias("fingerprint")))


def grouped_fingerprints(marked: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(fingerprint, root) for every distinct fingerprint, and (root, first) for every group of near duplicates.

    ``first`` is the row with the smallest id, then text hash; rows without an id come last.
    """
    row = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_text")
    distinct = settled(marked.groupBy("fingerprint").agg(F.min(row).alias("first")))
    roots = components(links_within(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.select("fingerprint", "root"), rooted.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint as a long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that the row reaches over links of at most ``max_bits`` bits, its own
    included. Texts that are null or have no word share the fingerprint 0 and are linked like any others.
    Repeated rows are linked as equal texts; an empty table gives an empty result; other columns are ignored.
    """
    marked = marked_rows(docs, id_column, text, words)
    rooted, groups = grouped_fingerprints(marked, max_bits)
    named = rooted.join(groups, "root").select("fingerprint", F.col("first._id").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("_id").alias(id_column), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without its near duplicates: of each group the row with the smallest id stays.

    Only rows of one group replace each other: different texts stay, also if they share an id or have none. Of
    repeated rows with the same id and text, one stays.
    """
    marked = marked_rows(docs, id_column, text, words)
    first = settled(grouped_fingerprints(marked, max_bits)[1].select("first._id", "first._text"))
    same = docs[id_column].eqNullSafe(first["_id"]) & (F.xxhash64(docs[text]) == first["_text"])
    kept = docs.join(first, same, "left_semi")
    repeated = marked.groupBy("_id", "_text").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates([id_column, text]) if repeated else kept


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    grouped = near_duplicates(documents(spark, data_dir))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
