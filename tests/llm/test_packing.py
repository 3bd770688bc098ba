"""Packed sequences as an exact round trip."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from civitas.llm import packing
from civitas.llm.common import documents

# Invented texts with characters that tokenizers treat in special ways.
ODD = [
    "", "  ", "a\x1cb", "It's DON'T we'll 12345 a1b2", "ΟΔΟΣ ΣΑΣ İstanbul", "é ́x", "<|endoftext|> x<|startoftext|>y",
    "中文 字符 😀👍🏽 ​ z‍z", "a b c\x85d\x0bq", "ﬁ Å ½ ²", "~!@#'s'S", None,
]


def test_ids_equal_the_tokenizers_own(spark, sf001):
    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = ODD + [r["text"] for r in documents(spark, sf001).limit(60).collect()]
    encoder = packing.BatchEncoder(vocabulary, most_parts=500)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string())), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_best_fill_comes_closest():
    assert sum(packing.best_fill({5: 2, 7: 1}, 12)) == 12
    assert sum(packing.best_fill({5: 2, 7: 1}, 11)) == 10
    assert packing.best_fill({9: 3}, 8) == []
    assert sorted(packing.best_fill({2: 3, 3: 1}, 9)) == [2, 2, 2, 3]


def test_sequences_are_full_and_hold_every_token_once(spark, sf001):
    vocabulary = packing.read_vocabulary()
    docs = documents(spark, sf001)
    pieces = packing.pack_texts(docs, vocabulary).toPandas()
    pieces["length"] = pieces["ids"].map(len) // 4
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        total = sequence["length"].sum()
        assert total == 4096 or total & (total - 1) == 0
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and (own["doc_tokens"] == len(ids)).all()
        if name % 20 == 0:
            assert ids == [*tokenizer.encode(texts[name] or "", add_special_tokens=False).ids, 2]
    assert set(texts) == set(pieces["doc_id"])


def test_null_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "a b", 6)], "doc_id long, text string, start int")
    got = packing.pack_texts(docs.coalesce(1), packing.read_vocabulary()).toPandas()
    assert len(got) == 3 and sorted(got["doc_tokens"]) == [1, 1, 3]
    assert packing.pack_texts(docs.limit(0), packing.read_vocabulary()).count() == 0
