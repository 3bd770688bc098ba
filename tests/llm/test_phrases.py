"""Phrase mining against counts of all word runs in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from civitas.llm import phrases


def plain_phrases(rows, least: int, share: int, top: int) -> list[tuple]:
    runs: dict[str, Counter] = {}
    for text, lang in rows:
        counts = runs.setdefault(lang or "und", Counter())
        small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, counts in runs.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and 100 * b >= share * a and any(q[i : i + len(phrase)] == phrase for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        n = sum(a for p, a in counts.items() if len(p) == 1)
        found += [(lang, rank + 1, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(found)


def random_rows(seed: int, texts: int) -> list[tuple]:
    """Invented texts of few words, so that many phrases repeat."""
    draw = random.Random(seed)
    words = ["a", "b", "É", "é", "of", "the", "New", "york", "'s", " x", "-"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "!"]
    rows = [("".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))), draw.choice(["en", "fr", None, "und"])) for _ in range(texts)]
    return [*rows, (None, "en"), ("", "xx"), ("in the new york times " * 40, "en"), ("in the new york times " * 40, "en")]


@pytest.mark.parametrize("shard", [24 << 20, 500])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard):
    """Also with many small shards, where no shard alone knows which phrases are frequent."""
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    rows = random_rows(5, 200)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, a int, phrase string").repartition(3)
    got = phrases.mine_phrases(docs, least=5, top=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(row) for row in got.collect()) == plain_phrases(rows, 5, 80, 60)


def test_an_empty_table_gives_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
