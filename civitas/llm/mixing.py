"""Sources mixed to target weights by hash-random keys and exact cuts.

Every document gets a random key that depends on its id alone. Within each source, documents in key order
form an epoch; the mix takes as many whole epochs as the source's target holds and then the head of one
more, cut at the exact word. The cut is found by prefix sums over key ranges and, inside the one range that
holds it, over documents. After that each document knows its share from its own key: no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.common import WORD, documents, settled, uniform

#: Weights of the sources in code-point order of their names (null last), repeating.
WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words, and no source more than so many times its own.
SHARE, MOST_EPOCHS = 1.5, 2
#: Tables of up to so many sources are broadcast; larger ones are joined by shuffling.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: shares by weight, none above ``most`` times its size.

    What a full source can't take is shared out again by weight among the others. In the end the full
    sources are those with the least room for their weight, so one ordered pass finds the level.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights))) + 1).cast("int"))
    room = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, after = room.rowsBetween(Window.unboundedPreceding, -1), room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * float(most))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(after))
        # The level holds from the first source on that has room for it; where none has, all are full.
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"])
    )
    target = F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def source_cuts(docs: DataFrame, id_column: str, size: str, ranges: int = 4096, **targets) -> DataFrame:
    """For each source: its target, the whole epochs taken, and where the last, partial one ends.

    ``_cut_key``, ``_cut_id``: key and id of the document in which it ends; ``_cut_words``: words taken of
    that document. They are null where the target is a whole number of epochs.
    """
    keyed = docs.select("source", F.col(id_column).alias("_id"), F.col(size).alias("_size"), mix_key(id_column).alias("_key"))
    keyed = keyed.withColumn("_range", F.floor(F.col("_key") * ranges))
    ranged = settled(keyed.groupBy("source", "_range").agg(F.sum("_size").alias("_words")))
    wanted = source_targets(ranged.groupBy("source").agg(F.sum("_words").alias("source_size")), **targets)
    wanted = settled(
        wanted.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    )
    so_far = Window.partitionBy("source").orderBy("_range")
    holds = (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest"))
    same = F.col("r.source").eqNullSafe(F.col("w.source"))
    range_cut = (
        ranged.withColumn("_before", F.sum("_words").over(so_far) - F.col("_words")).alias("r")
        .join(small(wanted).alias("w"), same).where(holds)
        .select("r.source", "_range", "_before", "_rest")
    )
    within = Window.partitionBy("source").orderBy("_key", "_id", "_size", "_row")
    doc_cut = (
        keyed.alias("r").join(small(settled(range_cut)).alias("w"), same & (F.col("r._range") == F.col("w._range")))
        .select("r.source", "_key", "_id", "_size", "_before", "_rest", F.monotonically_increasing_id().alias("_row"))
        .withColumn("_before", F.col("_before") + F.sum("_size").over(within) - F.col("_size"))
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_size") >= F.col("_rest")))
        .select("source", F.col("_key").alias("_cut_key"), F.col("_id").alias("_cut_id"), (F.col("_rest") - F.col("_before")).alias("_cut_words"))
    )
    return (
        wanted.alias("r").join(doc_cut.alias("w"), same, "left")
        .select("r.source", "source_size", "target", "epochs", "_cut_key", "_cut_id", "_cut_words")
    )


def mix_key(id_column: str) -> Column:
    return uniform(F.col(id_column), F.lit("mix"))


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few rows, else left to a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_SOURCES else df


def mix_sources(docs: DataFrame, id_column: str, size: str, **options) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``: the words that the mix takes of a row.

    ``taken`` is 0 for a row left out, its size for one taken once, up to twice its size for one repeated;
    in each source one row may be taken in part. ``docs`` needs a column ``source``; a null source is a
    source of its own. Taken words add up to the rounded target. Rows repeated with the same id are taken
    alike, so a cut that falls on such a row may miss the target by the row's copies. An empty table gives an
    empty result; columns of ``docs`` named like the new ones are replaced.
    """
    cuts = small(settled(source_cuts(docs, id_column, size, **options)))
    key = mix_key(id_column)
    ahead = (key < F.col("w._cut_key")) | ((key == F.col("w._cut_key")) & (F.col(f"r.{id_column}") < F.col("w._cut_id")))
    at = (key == F.col("w._cut_key")) & (F.col(f"r.{id_column}") == F.col("w._cut_id"))
    last = F.when(ahead, F.col(f"r.{size}")).when(at, F.least(F.col("w._cut_words"), F.col(f"r.{size}"))).otherwise(0)
    docs = docs.drop("source_size", "target", "taken")
    return docs.alias("r").join(cuts.alias("w"), F.col("r.source").eqNullSafe(F.col("w.source"))).select(
        "r.*", "w.source_size", "w.target", (F.col("w.epochs") * F.col(f"r.{size}") + last).cast("long").alias("taken")
    )


def mixed_texts(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with the columns of ``docs``.

    A document taken in part keeps its first words with the white space between them. Documents without
    words add nothing to the mix's size; they are kept once.
    """
    mixed = mix_sources(docs.withColumn("_words", word_count(F.col("text"))), id_column, "_words", **options)
    times = F.when(F.col("_words") > 0, F.ceil(F.col("taken") / F.col("_words"))).otherwise(1)
    repeats = F.posexplode(F.when(times > 0, F.sequence(F.lit(1), times.cast("int"))))
    left = F.col("taken") - (F.col("_time") * F.col("_words"))
    # Splitting before white space gives pieces of one word each, with the white space before it.
    head = F.array_join(F.slice(F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, F.greatest(left, F.lit(1)).cast("int")), "")
    return mixed.select("*", repeats.alias("_time", "_")).withColumn("text", F.when((left > 0) & (left < F.col("_words")), head).otherwise(F.col("text"))).select(*docs.columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, and its source's size and target."""
    sized = settled(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized, "doc_id", "size").select("doc_id", "size", "source_size", "target", "taken")
