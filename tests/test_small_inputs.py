"""Figures and logs on empty tables, chosen values outside the top lists, and many files."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest

from civitas.plans import figures, ingest
from civitas.sources import exports


@pytest.fixture(scope="module")
def cleaned(spark):
    # Invented tickets: six categories, of which "F" is the rarest.
    rows = [(datetime(2024, 1 + i % 3, 1), c, f"area {i % 2}", "CADASTRADA" if i % 2 else "ATENDIDA")
            for n, c in enumerate("ABCDEF") for i in range(20 - 3 * n)]
    return spark.createDataFrame(rows, "demand_ts timestamp, category string, area string, status string")


def test_backlog_of_a_category_outside_the_top_five(cleaned):
    got = figures.backlog_queue_of(cleaned, category="F").collect()
    assert [(r["area"], r["backlog_tickets"]) for r in got] == [("area 1", 2)]


def test_empty_tables(spark, cleaned):
    empty = cleaned.limit(0).selectExpr("*", "2024 AS year", "'2024-01' AS year_month")
    assert [(r["year"], r["tickets"]) for r in figures.year_volume_of(empty).collect()] == [(None, 0)]
    assert figures.monthly_volume_of(empty).count() == 0
    assert figures.status_balance_of(empty).count() == 0
    assert figures.category_after_date_of(empty, None, datetime(2025, 1, 1)).count() == 0


def test_bounds_are_wall_clock_times(spark):
    got = spark.range(1).select(figures._wall_clock(datetime(2020, 1, 1)).cast("string")).first()[0]
    assert got == "2020-01-01 00:00:00"


def test_every_file_is_logged(spark, caplog):
    rows = [(f"f{i:02}.csv", n, b"DATA_DEMANDA;BAIRRO" if n == 1 else b"x;y") for i in range(60) for n in (1, 2)] + [("bad.csv", 2, b"x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line binary")
    with caplog.at_level(logging.INFO):
        exports.check_loadable(lines)
        ingest.log_ingest(lines, exports.parse_export_lines(lines))
    assert sum("(1 rows)" in r.message for r in caplog.records) == 60
    assert any("bad.csv" in r.message for r in caplog.records)
    assert any("total loaded: 60 rows" in r.message for r in caplog.records)
