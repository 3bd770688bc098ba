"""Column functions on small hand-made frames, including the awkward spellings."""

from __future__ import annotations

import re
import unicodedata
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civitas import functions as cf


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def reference_parse(text):
    """The date rules written out by hand, as an independent check of the Spark parser."""
    if text is None:
        return None
    s = text.strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?", s)
    try:
        if m:
            y, mo, d, h, mi, se, fr = m.groups()
            if "T" in s and h is None:
                return None
            micro = int((fr or "0")[:6].ljust(6, "0"))
            return datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0), micro)
        if re.fullmatch(r"\d{8}", s):
            return datetime(int(s[:4]), int(s[4:6]), int(s[6:]))
        if re.fullmatch(r"\d{4}", s):
            return datetime(int(s), 1, 1)
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2}))?", s)
        if m:
            a, b, y, h, mi = m.groups()
            a, b = int(a), int(b)
            month, day = (a, b) if a <= 12 else (b, a)
            return datetime(int(y), month, day, int(h or 0), int(mi or 0))
    except ValueError:
        return None
    return None


def test_mixed_dates(spark):
    values = ["01/02/2024", "13/02/2024", "2024-01-02 10:00", "2024-01-02T10:00:00", "20240105", "2024", "lixo", None,
              "2024-03-05 10:00:00.123", "2024-02-30", "00/00/0000", "31/31/2022", "N/D", "", "2024-01", "2024-1-5",
              " 2024-01-02 10:00:00\t", "10/04/2024 11:30", "2024-01-02 10:00:60", "2024-01-02 24:00:00", "12/31/2024",
              "2024-01-02T10:00", "2024-01-02T", "02/30/2024", "1/2/2024 9:30"]
    got = _one(spark, values, cf.parse_mixed_ts("s"))
    assert got[:9] == [datetime(2024, 1, 2), datetime(2024, 2, 13), datetime(2024, 1, 2, 10), datetime(2024, 1, 2, 10),
                       datetime(2024, 1, 5), datetime(2024, 1, 1), None, None, datetime(2024, 3, 5, 10, 0, 0, 123000)]
    assert got == [reference_parse(v) for v in values]


def test_dates_of_the_tables_follow_the_rules(spark, sf001, data_root):
    import os

    texts = set()
    for folder in (sf001, os.path.join(data_root, "odd")):
        path = os.path.join(folder, "tickets_raw.parquet")
        if os.path.exists(path):
            t = pq.read_table(path, columns=["data_demanda", "data_ult_situacao"])
            texts |= set(t.column("data_demanda").to_pylist()) | set(t.column("data_ult_situacao").to_pylist())
    values = sorted(texts, key=lambda v: (v is None, v or ""))
    got = _one(spark, values, cf.parse_mixed_ts("s"))
    bad = [(v, g, reference_parse(v)) for v, g in zip(values, got) if g != reference_parse(v)]
    assert not bad, bad[:5]


def test_whole_days(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)), (datetime(2024, 1, 1, 23), datetime(2024, 1, 1, 1))],
        "s timestamp, e timestamp",
    )
    assert [r[0] for r in df.select(cf.whole_days("e", "s")).collect()] == [0, -1]


def test_strip_and_upper(spark):
    assert _one(spark, ["  a\t\u0085", None, "  Rua  x "], cf.clean_text("s")) == ["A", None, "RUA  X"]


def test_consolidate_categories(spark):
    got = _one(spark, ["x ARBORIZA e PAVIMENTA", "ilumina\u0085 x", "pavimentação", "OUTRO"], cf.clean_category("s"))
    assert got == ["ARBORIZACAO", "ILUMINACAO PUBLICA", "PAVIMENTACAO", "OUTRO"]


def test_consolidate_statuses(spark):
    got = _one(spark, ["PENDENTE DE EXECUÇÃO", " em preparação", "aguardando fiscalização", "Pendente", "ATENDIDA"], cf.clean_status("s"))
    assert got == ["EXECUCAO", "PREPARACAO", "FISCALIZACAO", "PENDENTE", "ATENDIDA"]


def test_accents(spark):
    assert _one(spark, ["Manutenção em lâmpada Ñ Ÿ Ø"], cf.normalise_name("s")) == ["MANUTENCAO EM LAMPADA N Y Ø"]


def test_accents_match_unicode_decomposition(spark):
    # Every Latin-1 and Latin Extended-A letter against Python's own decomposition.  Rarer
    # blocks are left out: Java and Python upper-case some of them by different Unicode versions.
    letters = "".join(chr(c) for c in range(0xC0, 0x180) if unicodedata.category(chr(c)).startswith("L"))
    expected = "".join(ch for ch in unicodedata.normalize("NFD", letters.upper()) if unicodedata.category(ch) != "Mn")
    assert _one(spark, [letters], cf.normalise_name("s")) == [expected]


def test_accent_removal_is_idempotent(spark):
    once = _one(spark, ["Praça São João", "  rua d'ávila "], cf.normalise_name("s"))
    twice = _one(spark, once, cf.normalise_name("s"))
    assert once == twice == ["PRACA SAO JOAO", "RUA D'AVILA"]


def test_mojibake_repair_and_guard(spark):
    # Deliberately broken text, made up for the test: UTF-8 bytes read as Latin-1.
    broken = "CALÃ\u0087ADAS"
    got = _one(spark, [broken, "São", "CALÃ§ADAS", "Ÿ Ã§", None, "AÃ\u0087Ã\u0083O"], cf.repair_mojibake("s"))
    assert got == ["CALÇADAS", "São", "CALÇADAS", "Ÿ Ã§", None, "AÇÃO"]


def test_abbreviate(spark):
    got = _one(spark, ["ALTO DO RIO", "VILA-NOVA", "TORAMI", "", "BOA VIAGEM", "IPSEP", None], cf.abbreviate("s"))
    assert got == ["A.D", "V.N", "TOR", "", "B.V", "IPS", None]


def test_slug_and_thousands(spark):
    assert _one(spark, ["Árvore de Decisão Regressora"], cf.slug("s")) == ["arvore_de_decisao_regressora"]
    assert _one(spark, [1234567, 0, 999], cf.thousands("n"), "n bigint") == ["1.234.567", "0", "999"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1),), (datetime(2021, 1, 3),)], "t timestamp")
    cal = cf.calendar_columns("t")
    rows = df.select(cal["weekday_num"], cal["iso_week"], cf.weekday_name("t"), cal["rainy"]).collect()
    assert [tuple(r) for r in rows] == [(0, 1, "Monday", 0), (6, 53, "Sunday", 0)]


def test_make_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([(2024, 2, 30), (2024, 13, 1), (2024, 4, 31), (2024, 2, 29)], "y int, m int, d int")
    got = [r[0] for r in df.select(cf.make_date_or_null("y", "m", "d")).collect()]
    assert got[:3] == [None, None, None] and str(got[3]) == "2024-02-29"


def test_backlog_flag_counts_null_as_not_waiting(spark):
    df = spark.createDataFrame([("PENDENTE",), ("ATENDIDA",), (None,)], "status string")
    got = df.agg(F.count("status"), F.count_if(cf.is_backlog("status")), F.count_if(~cf.is_backlog("status"))).first()
    assert tuple(got) == (2, 1, 2)


@pytest.mark.parametrize("value,expected", [(2.5, 2.0), (3.5, 4.0), (-2.5, -2.0)])
def test_half_even_rounding(spark, value, expected):
    assert _one(spark, [value], F.bround("s", 0), "s double") == [expected]
