"""Licence notices in texts, found by set similarity with the wording of known licences.

A text is cut into overlapping blocks of words. A block names a licence when it holds nearly all words of one of its
templates, in any order and whatever stands between them. The words of the templates are ordered by how often the
corpus uses them, rarest first. A block and a template that share enough words must share one of the first few in that
order (prefix filter), the block must be long enough (length filter), and after their first common word enough words
must be left in both (positional filter). Only pairs that pass are compared, so no match is missed and few are tried.
Exact phrases are looked up beside it, and their places counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents, settled

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wording of licence notices, as label and text.
TEMPLATES = (
    ("agpl-3.0", "gnu affero general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
CONTAINMENT = 0.9
#: Words of a block; the next one begins half a block later, so a notice of half a block lies whole in one of them.
BLOCK = 128
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ADDED = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def plain_words(text: str) -> Column:
    """The words of a text in lower case, each between single spaces; one space if there are none."""
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS, " "))
    small = F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), small, F.lit(" ")))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def word_ranks(plain: DataFrame, words: set[str]) -> dict[str, int]:
    """``words`` numbered by how many texts (column ``plain``) hold them, rarest first."""
    own = F.array_intersect(F.split("plain", " "), F.array(*[F.lit(w) for w in sorted(words)]))
    counts = {row["word"]: row["count"] for row in plain.select(F.explode(own).alias("word")).groupBy("word").count().collect()}
    return {word: rank for rank, word in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}


def base_places(df: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """``df`` (with ``plain`` and ``n_words``) with the places of the phrases: how many, the first and last, and their labels."""
    # The text is cut before each phrase, so the words up to a cut tell where it lies.
    held = [F.when(F.contains("plain", F.lit(f" {phrase} ")), label) for phrase, label in phrases.items()]
    parts = F.when(F.coalesce(*held).isNotNull(), F.split("plain", " (?=(?:" + "|".join(phrases) + ") )"))
    cut = df.withColumns({"_parts": parts, "_base": F.array_sort(F.array_distinct(F.array_compact(F.array(*held))))})
    return cut.withColumns({
        "n_base": F.coalesce(F.size("_parts") - 1, F.lit(0)).cast("long"),
        "first_word": spaces(F.element_at("_parts", 1)).cast("long"),
        "last_word": (F.col("n_words") - spaces(F.element_at("_parts", -1))).cast("long"),
    }).drop("_parts")


def candidate_blocks(ranks: Mapping[str, int], rare: Sequence[str], block: int) -> Column:
    """The blocks of column ``plain`` with a word of ``rare``, each as the sorted ranks of its template words."""
    step = block // 2
    words = F.split(F.trim("plain"), " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - step, F.lit(1)), F.lit(step))
    known, numbers = F.array(*[F.lit(w) for w in ranks]), F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    blocks = F.filter(F.transform(starts, lambda at: F.slice(words, at, block)), lambda own: F.arrays_overlap(own, F.array(*[F.lit(w) for w in rare])))
    ranked = F.transform(blocks, lambda own: F.array_sort(F.transform(F.array_intersect(own, known), lambda w: numbers[w])))
    return F.when(F.col("plain").rlike(" (?:" + "|".join(rare) + ") "), ranked)


def matches(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Pairs of a block (``row`` and ``own``, its ranks) and a template that it contains, with the share of words found."""
    blocks = blocks.select("row", "own", F.posexplode("own").alias("at", "rank"))
    templates = templates.select("label", "ranks", "needed", F.posexplode("ranks").alias("place", "rank"))
    # From their first common word on, both must have enough words left; this holds the prefix and the length filter too.
    left = F.least(F.size("own") - F.col("at"), F.size("ranks") - F.col("place")) >= F.col("needed")
    shared = F.size(F.array_intersect("own", "ranks"))
    tried = blocks.join(templates.where(F.size("ranks") - F.col("place") >= F.col("needed")), "rank").where(left)
    return tried.where(shared >= F.col("needed")).select("row", "label", (shared / F.size("ranks")).alias("share"))


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  containment: float = CONTAINMENT, block: int = BLOCK) -> DataFrame:
    """``docs`` without the text, and the licences that each text names.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places of the exact ``phrases`` and the first and last
    of them, in words from 0, null without any; ``base_labels``: labels of the phrases; ``labels``: those and the labels of the
    ``templates`` contained in a block; and ``score``: 1 with a phrase, otherwise the largest share of a template's words
    found in one block, from ``containment`` on, or 0. Whole texts are read. A null text counts as empty and names nothing, repeated rows are
    scanned each, columns named like the new ones are replaced, and an empty table gives an empty result.
    """
    others = [c for c in docs.columns if c != text and c not in ADDED]
    plain = docs.select(F.struct(*others).alias("row_"), plain_words(text).alias("plain"))
    ranks = word_ranks(plain, {w for _, wording in templates for w in wording.split()})
    rows = []
    for label, wording in templates:
        own = sorted({ranks[w] for w in wording.split()})
        rows.append((label, own, ceil(len(own) * containment - 1e-9)))
    names = list(ranks)
    rare = sorted({names[r] for _, own, needed in rows for r in own[: len(own) - needed + 1]})
    literal = [F.struct(F.lit(label).alias("label"), F.array(*[F.lit(r) for r in own]).alias("ranks"), F.lit(needed).alias("needed")) for label, own, needed in rows]
    known = docs.sparkSession.range(1).select(F.inline(F.array(*literal)))

    counted = plain.withColumn("n_words", (spaces(F.col("plain")) - 1).cast("long"))
    facts = base_places(counted, phrases).withColumn("blocks", candidate_blocks(ranks, rare, block)).drop("plain")
    facts = settled(facts.withColumn("row", F.monotonically_increasing_id()))
    found = matches(facts.select("row", F.explode("blocks").alias("own")), known).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    labels = F.array_sort(F.array_union("_base", F.coalesce("found", F.array().cast("array<string>"))))
    return facts.join(found, "row", "left").select(
        "row_.*", "n_words", "n_base", "first_word", "last_word", F.array_join("_base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(documents(spark, data_dir).select("doc_id", "text"))
