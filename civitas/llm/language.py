"""Language of a text: its family first, then the closest languages one against one.

Letters are lower-cased, everything else counts as a space, and hashed runs of three characters are the
features. One linear support vector machine per family tells families apart; inside the family each pair of
languages has a machine of its own, and the language that wins most duels is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents, folds, uniform

#: Families of closely related languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la ast",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga cy gd br",
    "turkic": "tr az kk uz ky tk tt",
    "indic": "hi bn mr ne pa gu ur sa",
    "iranian": "fa ps ku tg",
    "semitic": "ar he mt am",
    "dravidian": "ta te kn ml",
    "malayic": "id ms jv su tl",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

FEATURES = 1 << 14
UNKNOWN = "und"
#: Characters handled at once, at least two; a longer text is read in steps.
STEP = 1 << 20


@lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """The lower-case letter for each code point, or a space for what is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(lower) if len(lower := char.lower()) == 1 else code
    return table


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashes below ``FEATURES`` of the runs of three characters that hold a letter, step by step."""
    for start in range(0, len(text), STEP):
        codes = np.frombuffer(text[max(start - 2, 0) : start + STEP].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        ends = [np.full(int(at_end), 32, dtype=np.uint32) for at_end in (start == 0, start + STEP >= len(text))]
        codes = np.concatenate([ends[0], folded()[codes], ends[1]])
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        hashes = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) >> np.uint32(18)
        yield hashes[b != 32]


def profile(text: str) -> np.ndarray:
    """Shares of the features in the text, scaled to length 1."""
    counts = sum((np.bincount(h, minlength=FEATURES) for h in trigrams(text)), np.zeros(FEATURES))
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def separate(products: np.ndarray, sides: np.ndarray, cost: float = 10.0, rounds: int = 20) -> np.ndarray:
    """Weights of the examples in a linear support vector machine, by dual coordinate descent.

    ``products``: inner products of the examples; ``sides``: 1 or -1 for each.
    """
    weights, margins = np.zeros(len(sides)), np.zeros(len(sides))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(sides)):
            new = np.clip(weights[i] + (1 - sides[i] * margins[i]) / products[i, i], 0, cost)
            if new != weights[i]:
                margins += (new - weights[i]) * sides[i] * products[i]
                weights[i] = new
    return weights * sides


@dataclass
class LanguageModel:
    """``machines``: a column of feature weights for each family and each pair of languages of a family."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    machines: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 if the text is null or has no letter."""
        counts = np.zeros(FEATURES)
        for hashes in trigrams(text or ""):
            counts += np.bincount(hashes, minlength=FEATURES)
        if not (total := counts.sum()) or not self.families:
            return UNKNOWN, 0.0
        seen = np.flatnonzero(counts)
        margins = np.sqrt(counts[seen] / total) @ self.machines[seen]
        chances = 1 / (1 + np.exp(-2 * np.clip(margins, -50, 50)))
        best = int(np.argmax(margins[: len(self.families)]))
        family = self.families[best]
        won = dict.fromkeys(self.members[family], 0.0)
        worst = dict.fromkeys(self.members[family], float(chances[best]))
        for (a, b), chance in zip(self.pairs, chances[len(self.families) :], strict=True):
            if a in won and b in won:
                won[a] += (chance >= 0.5) + chance / 1e3
                won[b] += (chance < 0.5) + (1 - chance) / 1e3
                worst[a], worst[b] = min(worst[a], float(chance)), min(worst[b], float(1 - chance))
        language = max(won, key=won.get)
        return language, worst[language]


def fit_languages(labelled: DataFrame, per_language: int = 400, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """A model of the languages in ``labelled``, from about ``per_language`` texts of each, chosen by hash.

    Rows with a null text or language are left out. The examples' profiles reach the driver, so their number
    bounds its memory: languages times ``per_language`` times 64 KB.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(lang).count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, per_language / n)]) if counts else F.lit(None)

    @F.pandas_udf("binary")
    def profiled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: profile(t).astype(np.float16).tobytes())

    chosen = known.where(uniform(F.col(key), F.lit("language")) < share[F.col(lang)]) if counts else known
    examples = chosen.select(F.col(lang).alias("lang"), profiled(text).alias("profile")).toPandas()
    languages = sorted(set(examples["lang"]))
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(FAMILY_OF.get(language, language), []).append(language)
    families = sorted(members)
    pairs = [pair for family in families for pair in combinations(members[family], 2)]
    if not languages:
        return LanguageModel([], {}, [], np.zeros((FEATURES, 0), dtype=np.float32))
    rows = np.stack([np.frombuffer(p, dtype=np.float16) for p in examples["profile"]]).astype(np.float32)
    # One more feature of value 1 would be the offset; adding 1 to each product has the same effect.
    products = (rows @ rows.T).astype(np.float64) + 1e-6
    spoken = examples["lang"].to_numpy()
    family = np.array([FAMILY_OF.get(language, language) for language in spoken])
    tasks = [(np.ones(len(spoken), dtype=bool), family == name) for name in families]
    tasks += [((spoken == a) | (spoken == b), spoken == a) for a, b in pairs]
    machines = np.zeros((FEATURES, len(tasks)), dtype=np.float32)
    for column, (among, side) in enumerate(tasks):
        at = np.flatnonzero(among)
        machines[:, column] = separate(products[np.ix_(at, at)], np.where(side[at], 1.0, -1.0)) @ rows[at]
    return LanguageModel(families, members, pairs, machines)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replaced if there), from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows and other columns stay as they
    are; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    marked = docs.drop("lang_pred", "score").withColumn("_found", predicted(text))
    return marked.select("*", "_found.lang_pred", "_found.score").drop("_found")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the last quarter is held out."""
    docs = documents(spark, data_dir)
    held_out = folds("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
