"""Fixed phrases of a corpus: neighbouring words that stand together far more often than apart.

The texts are cut into shards of one language each, and every shard gets an FM-index over its words: the words that
precede its sorted suffixes (the Burrows-Wheeler transform). All places of a phrase are one interval of the suffixes;
the words before them tell how the phrase goes on to the left, how often, and where the intervals of the longer
phrases lie. Phrases grow that way to ``LONGEST`` words in all intervals at once. The counts of all shards are summed in Spark,
first those of words, then those of pairs, and only what is frequent in the whole corpus grows further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from civitas.llm.common import documents, settled
from civitas.operators.relational import row_positions
from civitas.session import run_id, work_path

LONGEST = 4
#: Bytes of text that one task gathers before it builds the indexes of its shards.
SHARD_BYTES = 10 << 20
#: Size of the sketch that tells every task which pairs are frequent (16 MB).
SKETCH_BITS = 1 << 27
#: Lower case for A-Z; tabs part words like spaces; marks and line ends part pieces of text.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)


def word_ids(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of the texts and the number of each word in turn; 0 stands between pieces."""
    text = b" . ".join([b".", *texts, b""]).translate(PLAIN).replace(b".", b" . ")
    words = pc.split_pattern(pa.array([text], pa.large_binary()), b" ").flatten()
    coded = words.filter(pc.not_equal(words, pa.scalar(b"", pa.large_binary()))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def suffix_order(ids: np.ndarray, depth: int = LONGEST) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` words (a power of two), ties by place."""
    ranks, reach = ids, 1
    while reach < depth:
        after = np.append(ranks[reach:], np.zeros(reach, dtype=np.int64))
        pairs = ranks * (int(ranks.max()) + 1) + after
        reach *= 2
        if reach < depth:
            ranks = np.unique(pairs, return_inverse=True)[1]
    return np.argsort(pairs, kind="stable")


class WordIndex:
    """The FM-index of one shard.

    ``before``: the word before each sorted suffix; ``begins``: where the suffixes of each first word begin;
    ``target``: for each suffix, the place in the order of the one that starts a word earlier; ``after``: a word later.
    """

    def __init__(self, before: np.ndarray, words: int) -> None:
        self.before = before
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(before, minlength=words))])
        self.target = np.empty(len(before), dtype=np.int64)
        self.target[np.argsort(before, kind="stable")] = np.arange(len(before))

    def intervals(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each word's interval."""
        return self.begins[words], self.begins[words + 1] - self.begins[words]

    def grow(self, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All phrases that begin one word before those of the given intervals.

        Returns for each its parent's number, the new first word and its interval.
        """
        parents = np.repeat(np.arange(len(starts)), counts)
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(len(parents))
        inside = self.before[places] > 0
        parents, places = parents[inside], places[inside]
        keys = parents * len(self.begins) + self.before[places]
        # The first place of a new phrase among its parent's suffixes leads to the start of its interval.
        _, firsts, sizes = np.unique(keys, return_index=True, return_counts=True)
        return parents[firsts], self.before[places[firsts]], self.target[places[firsts]], sizes


def index_texts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """One row per shard: ``shard``, ``lang``, the distinct ``words`` with their ``counts``, and the word ``before`` each sorted suffix."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("before", pa.binary())])

    def built(texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            words, ids = word_ids(own)
            before = ids[suffix_order(ids) - 1].astype(np.int32)
            lists = [pa.ListArray.from_arrays([0, len(words)], own) for own in (words.cast(pa.string()), pa.array(np.bincount(ids)))]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), *lists, pa.array([pa.compress(before, codec="zstd", asbytes=True)])], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = {}, 0
        for batch in batches:
            for lang, own in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                texts.setdefault(lang, []).append(own)
                size += len(own)
                if size > SHARD_BYTES:
                    yield from built(texts)
                    texts, size = {}, 0
        yield from built(texts)

    own = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    shards = own.mapInArrow(index, "lang string, words array<string>, counts array<long>, before binary")
    # A columnar table keeps the indexes small, and the word counts can be read without them.
    folder = work_path(docs.sparkSession, "phrases", run_id())
    shards.withColumn("shard", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def opened(shard: pa.Table | pa.RecordBatch) -> tuple[pa.Array, WordIndex]:
    """The words and the index of a shard."""
    words, size = shard["words"][0].values, 4 * pc.sum(shard["counts"][0].values).as_py()
    before = pa.decompress(shard["before"][0].as_py(), size, codec="zstd")
    return words, WordIndex(np.frombuffer(before, dtype=np.int32).astype(np.int64), len(words))


def places(words: pa.Array, of: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(of, value_set=words).to_numpy().astype(np.int64)


def count_pairs(shards: DataFrame, live: DataFrame) -> DataFrame:
    """Pairs of ``live`` words (``shard``, ``word`` and its number ``id``), counted in each shard: ``pair`` holds both numbers."""
    def count(shard: pa.Table, live: pa.Table) -> pa.Table:
        if not live.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("pair", "count")})
        words, index = opened(shard)
        own, ids = places(words, live["word"]), np.zeros(len(words), dtype=np.int64)
        ids[own] = live["id"].to_numpy()
        parents, added, _, counts = index.grow(*index.intervals(own))
        kept = ids[added] > 0
        pairs, counts = (ids[added] << 32 | ids[own[parents]])[kept], counts[kept]
        # In order, neighbouring rows share most bytes, which makes the shuffle smaller.
        order = np.argsort(pairs)
        return pa.table({"pair": pairs[order], "count": counts[order]})

    live = live.withColumnRenamed("shard", "_shard")
    return shards.groupBy("shard").cogroup(live.groupBy("_shard")).applyInArrow(count, "pair long, count long")


def word_hashes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([xxh3_64_intdigest(word) for word in words.to_pylist()], dtype=np.uint64)


def sketch_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of each pair in the sketch, from the hashes of its words."""
    return (first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(3)) % np.uint64(SKETCH_BITS)


def pair_sketch(pairs: DataFrame) -> np.ndarray:
    """A bit for every pair (``first``, ``second``), in ``SKETCH_BITS`` bits however many pairs there are."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = sketch_bits(word_hashes(batch["first"]), word_hashes(batch["second"]))
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(5)).astype(np.int64)), pa.array(np.int64(1) << (bits & np.uint64(31)).astype(np.int64))], names=["at", "bits"])

    rows = pairs.select("first", "second").mapInArrow(place, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    sketch = np.zeros(SKETCH_BITS >> 5, dtype=np.uint32)
    sketch[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return sketch


def count_long(shards: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words and more, counted in each shard, where all neighbouring words are among ``pairs``.

    The pairs are looked up in a sketch of fixed size; one that it holds by chance costs a few more counts and changes no result.
    """
    shared = shards.sparkSession.sparkContext.broadcast(pair_sketch(pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            words, index = opened(shard)
            hashes, own = word_hashes(words), np.arange(1, len(words))
            firsts, (starts, counts), phrases = own, index.intervals(own), words[1:]
            for length in range(2, LONGEST + 1):
                parents, added, starts, counts = index.grow(starts, counts)
                bits = sketch_bits(hashes[added], hashes[firsts[parents]])
                kept = shared.value[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32) & 1 > 0
                parents, firsts, starts, counts = parents[kept], added[kept], starts[kept], counts[kept]
                phrases = pc.binary_join_element_wise(words.take(pa.array(firsts)), phrases.take(pa.array(parents)), " ")
                if length > 2:
                    lang = pa.array([shard["lang"][0].as_py()] * len(counts), pa.string())
                    yield pa.RecordBatch.from_arrays([lang, phrases, pa.array(counts)], names=["lang", "phrase", "count"])

    return shards.select("lang", "words", "counts", "before").mapInArrow(count, "lang string, phrase string, count long")


def frequent_phrases(shards: DataFrame, least: int) -> DataFrame:
    """All phrases of up to ``LONGEST`` words with at least ``least`` occurrences: ``lang``, ``phrase``, ``length`` and ``a``."""
    def summed(counts: DataFrame, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("count").alias("a")).where(F.col("a") >= least)

    in_shards = shards.select("lang", "shard", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("count"))).alias("word", "count"))
    words = settled(row_positions(summed(in_shards.where("word != '.'"), "lang", "word"), ["lang", "word"], "id"))
    pairs = summed(count_pairs(shards, in_shards.join(words, ["lang", "word"]).select("shard", "word", "id")), "pair")
    pairs = pairs.withColumns({"left": F.shiftright("pair", 32), "right": F.col("pair").bitwiseAND((1 << 32) - 1)})
    pairs = pairs.join(words.select(F.col("id").alias("left"), "lang", F.col("word").alias("first")), "left")
    pairs = settled(pairs.join(words.select(F.col("id").alias("right"), F.col("word").alias("second")), "right"))

    short = words.select("lang", F.col("word").alias("phrase"), "a").unionByName(pairs.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a"))
    return short.unionByName(summed(count_long(shards, pairs), "lang", "phrase")).withColumn("length", F.size(F.split("phrase", " ")))


def exact(number: Column | str) -> Column:
    """A number with 38 digits, for products that pass 64 bits."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(38,0)")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the counts ``l`` and ``r`` of both parts at the cut that binds least, and its score."""
    whole = counts.where("length > 1").withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
    cut = whole.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    score = F.call_function("div", exact(F.lit(2_000_000)) * exact("a"), exact("l") + exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cut.groupBy("lang", "phrase", "length", "a").agg(weakest.alias("cut")).select("lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score")


def covered(counts: DataFrame, share: int) -> DataFrame:
    """Phrases that stand inside one longer phrase in at least ``share`` percent of their places.

    A phrase that covers another so often contains one that is a word longer than it and at least as frequent, so those are enough.
    """
    longer = counts.where("length > 2")
    inner = F.expr("array(substring_index(phrase, ' ', length - 1), substring(phrase, char_length(substring_index(phrase, ' ', 1)) + 2))")
    most = longer.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return most.join(counts, ["lang", "phrase"]).where(exact("longer") * 100 >= exact("a") * share).select("lang", "phrase")


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` fixed phrases of 2 to ``LONGEST`` words of each language, strongest first.

    A phrase counts from ``least`` occurrences on (``a``), whole texts and all overlaps included. ``l`` and ``r`` count its two parts where
    they bind least; ``score`` is two million times ``a`` over their sum, rounded down; ``n`` counts the language's words. Phrases that
    stand inside one longer phrase in ``share`` percent of their places are left out. Ties go to the more frequent phrase, then to
    the smaller in UTF-8. Letters A-Z are lowered. Null texts are empty, a null language is ``und``, repeated rows count each, other
    columns are ignored, and an empty table gives an empty result.
    """
    shards = index_texts(docs, text, language)
    counts = settled(frequent_phrases(shards, least))
    sizes = shards.select("lang", F.expr("aggregate(slice(counts, 2, size(counts)), 0L, (n, own) -> n + own)").alias("size")).groupBy("lang").agg(F.sum("size").alias("n"))
    kept = scored(counts).join(covered(counts, share), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of all documents, by language."""
    return mine_phrases(documents(spark, data_dir))
