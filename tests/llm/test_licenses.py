"""Licence notices against a plain search. All texts here are made up for the tests."""

from __future__ import annotations

import re

from civitas.llm import licenses

TEXTS = [
    None,
    "",
    "... --- ...",
    "MIT License",
    "cc BY cc by and the\nApache, License!",
    "Code under the GNU General Public License, version 3; the MIT license; again mit-license.",
    "permission is granted HEREBY free of charge to any person obtaining a copy of this software and its associated documentation files "
    "to deal in the software without any restriction",
    "redistribution and use in source forms are permitted",
    "Licensed under CC-BY-NC 4.0",
    "öffentlich mit Lizenz, cc ; by",
    "x " * 5000 + "released under the MIT license " + "y " * 5000,
    "Released\nunder\n\nthe License of MIT",
]


def plain_scan(text: str | None) -> tuple:
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    base = {label for _, label in places}
    best, labels, step = 0.0, set(base), licenses.BLOCK // 2
    for start in range(0, max(len(words) - step, 1), step):
        own = set(words[start : start + licenses.BLOCK])
        for label, wording in licenses.TEMPLATES:
            share = len(own & set(wording.split())) / len(set(wording.split()))
            if share >= licenses.CONTAINMENT:
                labels.add(label)
                best = max(best, share)
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if base else best)


def test_scan_equals_a_plain_search(spark):
    """Columns that carry names of the result or of its steps do no harm; a repeated row is scanned twice."""
    rows = [(n, text, "kept", "old") for n, text in enumerate([*TEXTS, TEXTS[5]])]
    docs = spark.createDataFrame(rows, "row long, text string, plain string, labels string")
    got = licenses.scan_licenses(docs).orderBy("row").collect()
    assert [tuple(row)[2:] for row in got] == [plain_scan(text) for _, text, _, _ in rows]
    assert {row["plain"] for row in got} == {"kept"}


def test_wording_without_the_phrase_is_found(spark):
    got = licenses.scan_licenses(spark.createDataFrame([(1, TEXTS[6]), (2, TEXTS[7])], "id long, text string")).orderBy("id").collect()
    assert [(row["base_labels"], row["labels"]) for row in got] == [("", "mit"), ("", "")]
    assert got[0]["score"] > 0.9


def test_an_empty_table_gives_an_empty_result(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "id long, text string")).count() == 0
