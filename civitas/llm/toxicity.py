"""Toxicity of texts by their nearest labelled examples.

The terms are whole words and word beginnings that the labels single out. Texts are TF-IDF vectors over them, with
document counts from the whole corpus. The nearest examples by cosine are found exactly in an inverted index whose
postings are cut into blocks: the largest weights in a block bound what it can score, so blocks are opened from
the highest bound down until none can change the result. Near examples vote by their cosine, and the votes are
calibrated on the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents, folds, settled, uniform

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are terms of their own, beside whole words.
STEMS = (4, 5, 6)
EXAMPLES = 12_000
#: The most toxic texts that propose terms; their ids go to all tasks.
PROPOSERS = 200_000
NEIGHBOURS, BLOCK = 10, 64
REJECT = 0.7


def terms_of(text: str) -> set[str]:
    """Whole words, marked by a closing space, and word beginnings."""
    words = set(LETTERS.findall(text.lower()))
    return {w + " " for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n}


class TermCounter:
    """Counts a fixed set of terms in texts in one pass over the characters."""

    def __init__(self, terms: list[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            entry = self.automaton.get(term.rstrip(), [])
            self.automaton.add_word(term.rstrip(), [*entry, (number, len(term.rstrip()), term.endswith(" "))])
        if terms:
            self.automaton.make_automaton()
        self.empty = not terms

    def count(self, text: str | None) -> dict[int, int]:
        found: Counter = Counter()
        if not text or self.empty:
            return found
        text = text.lower()
        for end, entries in self.automaton.iter(text):
            for number, length, whole in entries:
                start = end - length + 1
                if (start == 0 or not text[start - 1].isalpha()) and not (whole and text[end + 1 : end + 2].isalpha()):
                    found[number] += 1
        return found


@dataclass
class ExampleIndex:
    """Postings of the examples by term, in blocks of ``BLOCK`` examples.

    ``postings[t]``: example numbers and weights; ``starts[t]``: where each block begins in them;
    ``highest[t]``: the largest weight in each block.
    """

    postings: list[tuple[np.ndarray, np.ndarray]]
    starts: np.ndarray
    highest: np.ndarray
    size: int

    @classmethod
    def build(cls, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> ExampleIndex:
        blocks = -(-len(vectors) // BLOCK)
        rows: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for number, (own, weights) in enumerate(vectors):
            for term, weight in zip(own.tolist(), weights.tolist(), strict=True):
                rows[term].append((number, weight))
        postings = [(np.array([n for n, _ in row], dtype=np.int64), np.array([w for _, w in row])) for row in rows]
        starts = np.array([np.searchsorted(numbers, np.arange(blocks + 1) * BLOCK) for numbers, _ in postings]).reshape(terms, blocks + 1)
        highest = np.zeros((terms, blocks))
        for term, (numbers, weights) in enumerate(postings):
            np.maximum.at(highest[term], numbers // BLOCK, weights)
        return cls(postings, starts, highest, len(vectors))

    def nearest(self, own: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above 0, and the cosines; ties go to the smaller number."""
        bounds = weights @ self.highest[own]
        best = np.zeros(0), np.zeros(0, dtype=np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best[0]) == k and bounds[block] < best[0][-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(own, weights, strict=True):
                numbers, values = self.postings[term]
                a, b = self.starts[term, block], self.starts[term, block + 1]
                scores[numbers[a:b] - block * BLOCK] += weight * values[a:b]
            if block == without // BLOCK and without >= 0:
                scores[without % BLOCK] = 0
            hits = np.flatnonzero(scores)
            scores, numbers = np.concatenate([best[0], scores[hits]]), np.concatenate([best[1], hits + block * BLOCK])
            order = np.lexsort((numbers, -scores))[:k]
            best = scores[order], numbers[order]
        return best[1], best[0]


def rising(votes: np.ndarray, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing fit of outcomes to votes, as points to interpolate between."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for vote, outcome in zip(votes[order], outcomes[order], strict=True):
        pools.append([vote, vote, outcome, 1.0])
        while len(pools) > 1 and (pools[-2][2] / pools[-2][3] >= pools[-1][2] / pools[-1][3] or pools[-2][1] == pools[-1][0]):
            low, high = pools[-2:]
            pools[-2:] = [[low[0], high[1], low[2] + high[2], low[3] + high[3]]]
    return np.array([x for p in pools for x in p[:2]]), np.array([p[2] / p[3] for p in pools for _ in range(2)])


@dataclass
class ToxicityModel:
    """``base``: the share of toxic examples among those without any term; ``curve``: the votes' calibration."""

    terms: list[str]
    rarity: np.ndarray
    index: ExampleIndex
    ids: np.ndarray
    toxic: np.ndarray
    base: float
    curve: tuple[np.ndarray, np.ndarray]

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        own = np.array(sorted(counts), dtype=np.int64)
        weights = (1 + np.log([counts[t] for t in own])) * self.rarity[own]
        return own, weights / np.sqrt((weights**2).sum())

    def vote(self, own: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[float, np.ndarray]:
        """The share of toxic votes, drawn towards the base by half a vote, and the examples that voted."""
        numbers, cosines = self.index.nearest(own, weights, NEIGHBOURS, without)
        return float((cosines @ self.toxic[numbers] + 0.5 * self.base) / (cosines.sum() + 0.5)), numbers

    def score(self, counts: dict[int, int]) -> tuple[float, list[int]]:
        """The chance that a text is toxic, and the ids of its three nearest examples."""
        if not counts:
            return self.base, []
        vote, numbers = self.vote(*self.vector(counts))
        return float(np.interp(vote, *self.curve)) if len(self.curve[0]) else vote, self.ids[numbers[:3]].tolist()


def leans_toxic(share: float, deviations: float = 6.0) -> Column:
    """Whether toxic texts hold a term (columns ``known`` and ``toxic``: labelled and toxic texts with it) clearly too often.

    It must lie ``deviations`` standard deviations above the count expected of it, and half of its texts, or three
    times the usual share, must be toxic. A further text that isn't toxic never makes a term lean that did not before.
    """
    off = (F.col("toxic") - F.col("known") * share) / F.sqrt(F.col("known") * share * (1 - share))
    return (off > deviations) & (F.col("toxic") >= F.col("known") * min(0.5, 3 * share))


def candidate_terms(texts: DataFrame, share: float) -> list[str]:
    """Terms that may lean toxic by ``texts``: text, toxic, and for how many labelled texts each stands (``weight``)."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, toxic = Counter(), Counter()

        def counts() -> pd.DataFrame:
            return pd.DataFrame([(t, n, float(toxic[t])) for t, n in known.items()], columns=["term", "known", "toxic"])

        for batch in batches:
            for text, label, weight in zip(batch["text"], batch["toxic"], batch["weight"], strict=True):
                for term in terms_of(text or ""):
                    known[term] += weight
                    toxic[term] += weight * label
                if len(known) > 500_000:
                    yield counts()
                    known, toxic = Counter(), Counter()
        yield counts()

    counts = texts.select("text", "toxic", "weight").mapInPandas(counted, "term string, known double, toxic double")
    counts = counts.groupBy("term").agg(F.sum("known").alias("known"), F.sum("toxic").alias("toxic"))
    return sorted(row[0] for row in counts.where(leans_toxic(share)).select("term").collect())


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, ``term`` (its number in ``terms``) and ``n`` for all terms that the texts hold."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("map<int,int>")
    def counted(texts: pd.Series) -> pd.Series:
        counter = TermCounter(shared.value)
        return pd.Series([dict(counter.count(text)) for text in texts], dtype=object)

    return docs.select("doc_id", F.explode(counted("text")).alias("term", "n"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, least: int = 5) -> ToxicityModel:
    """A model from the labelled texts; term rarity comes from all ``docs``.

    ``docs``: doc_id and text; ``labels``: doc_id and toxic (0 or 1). Null labels are left out; of several
    labels for a document the highest counts. Equal texts count once, so a text with many copies doesn't make all its
    words telling. All toxic texts (about ``PROPOSERS``, if there are more) and about ``examples`` others, chosen by hash,
    propose the terms; what they are worth is counted over all labelled texts, and every term that leans toxic and occurs
    in ``least`` of them counts. Of the texts with such terms about ``examples`` become neighbours, and more where a rare
    term would lack them. Texts are read where they lie: only ids, hashes and counts of terms are joined.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    docs = docs.select("doc_id", "text")
    labelled = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(labels, "doc_id").groupBy("hash").agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
    labelled = settled(labelled.select("first.*").dropDuplicates(["doc_id"]))
    total, share = labelled.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    share = min(max(share, 1e-9), 1 - 1e-9)
    chance = F.when(F.col("toxic") == 1, min(1.0, PROPOSERS / max(total * share, 1))).otherwise(min(1.0, examples / max(total * (1 - share), 1)))
    some = labelled.where(uniform("doc_id") < chance).withColumn("weight", 1 / chance)
    # The number of ids is bounded, so they can go to the texts.
    terms = candidate_terms(docs.join(F.broadcast(some), "doc_id"), share)

    found = settled(count_terms(docs, terms))
    in_labelled = settled(found.join(labelled, "doc_id"))
    worth = in_labelled.groupBy("term").agg(F.count("*").alias("known"), F.sum("toxic").alias("toxic")).where((F.col("known") >= least) & leans_toxic(share))
    telling = found.groupBy("term").agg(F.count("*").alias("texts")).join(worth, "term").orderBy("term").collect()
    size, numbers = docs.count(), {row["term"]: number for number, row in enumerate(telling)}
    terms, rarity = [terms[row["term"]] for row in telling], np.array([1 + np.log((1 + size) / (1 + row["texts"])) for row in telling])

    own = F.map_from_entries(F.collect_list(F.struct("term", "n")))
    with_terms = in_labelled.join(worth.select("term", "known"), "term").groupBy("doc_id", "toxic").agg(own.alias("counts"), F.min("known").alias("rarest"))
    with_terms = settled(with_terms)
    all_with, toxic_with = with_terms.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    bare, bare_toxic = total - all_with, round(total * share) - toxic_with
    kept = F.greatest(F.lit(examples / max(all_with, 1)), 2 * NEIGHBOURS / F.col("rarest"))
    rows = [row.asDict() for row in with_terms.where(uniform("doc_id") < kept).select("doc_id", "toxic", "counts").collect()]
    for row in rows:
        row["counts"] = {numbers[term]: n for term, n in row["counts"].items()}
    rows.sort(key=lambda row: row["doc_id"])
    model = ToxicityModel(
        terms, rarity, ExampleIndex.build([], len(terms)), np.array([row["doc_id"] for row in rows]), np.array([row["toxic"] for row in rows], dtype=float),
        (bare_toxic + 0.1) / (bare + 1), (np.zeros(0), np.zeros(0)),
    )
    # Examples with the same leading term lie together, which keeps the bounds of the blocks apart.
    vectors = [model.vector(row["counts"]) for row in rows]
    order = sorted(range(len(rows)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i))
    vectors, model.ids, model.toxic = [vectors[i] for i in order], model.ids[order], model.toxic[order]
    model.index = ExampleIndex.build(vectors, len(terms))
    votes = np.array([model.vote(*vector, without=i)[0] for i, vector in enumerate(vectors)])
    if len(votes):
        model.curve = rising(votes, model.toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", reject: float = REJECT) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``reject`` on) and ``evidence``: the nearest examples' ids.

    Whole texts are scored by themselves. A text that is null, empty or without any known term gets the share of
    toxic ones among such examples. Repeated rows score alike, columns named like the new ones are replaced, and
    an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        counter = TermCounter(shared.value.terms)
        return pd.DataFrame([shared.value.score(counter.count(t)) for t in texts], columns=["score", "evidence"])

    marked = docs.drop("score", "predicted", "evidence").withColumn("_found", scored(text))
    return marked.select("*", "_found.score", (F.col("_found.score") >= reject).cast("int").alias("predicted"), "_found.evidence").drop("_found")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts predicted to be toxic."""
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("predicted = 0").select(*docs.columns)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the last third is held out."""
    docs = documents(spark, data_dir)
    held_out = folds("doc_id", 3) == 1
    model = fit_toxicity(docs, documents(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "score", "predicted", "evidence")
