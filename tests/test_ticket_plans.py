"""What jobs over tickets read and compute, seen in their plans."""

from __future__ import annotations

import re

from civitas.plans import areas as A
from civitas.plans import cleaning as C
from civitas.plans import figures as G
from civitas.plans import models as M
from civitas.plans import quality as Q

RAW = ("source_file string, data_demanda string, data_ult_situacao string, bairro string, gruposervico_descricao string, "
       "servico_descricao string, logradouro string, situacao string, latitude string, longitude string")


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def folder(spark, scratch: str) -> str:
    rows = [("a.csv", "2024-01-02", "2024-01-05", area, "PODA", "CORTE", "RUA A", "ATENDIDA", None, None) for area in ["ALTO"] * 3 + ["BAIXO"] * 2]
    spark.createDataFrame(rows, RAW).write.parquet(f"{scratch}/tickets_raw.parquet")
    return scratch


def test_each_date_is_parsed_once(spark, scratch):
    raw = C.read_raw(spark, folder(spark, scratch))
    assert plan(C.bottleneck_rows(raw)).count(r"^\d{8}$") == 1
    assert plan(C.resolution_candidates(raw)).count(r"^\d{8}$") == 2


def test_an_area_profile_reads_only_what_it_counts(spark, scratch):
    profile = G.area_profile_of(C.dashboard_table(spark, folder(spark, scratch)), min_volume=2)
    assert "Window" not in plan(profile) and "InMemoryRelation" not in plan(profile) and "logradouro" not in plan(profile).split("Relation")[0]
    assert [(r["area"], r["volume"]) for r in profile.collect()] == [("ALTO", 3)]
    assert A._profile(spark, scratch).count() == 0


def test_validation_reads_each_training_set_once(spark, scratch):
    raw = C.read_raw(spark, folder(spark, scratch))
    requests = spark.createDataFrame([(1, "ALTO", "PODA", 2024, 2, 10)], "request_ref bigint, bairro string, servico string, ano int, mes int, dia int")
    checked = M.validated(requests, C.bottleneck_rows(raw), C.resolution_rows(raw))
    assert "parquet" not in plan(checked)
    assert checked.first()["reason"] is None


def test_whole_rows_are_counted_in_parts(spark, scratch):
    raw = C.read_raw(spark, folder(spark, scratch))
    report = Q.defects_per_file(raw)
    assert "RepartitionByExpression" in plan(report)
    assert (report.first()["rows"], report.first()["copies"]) == (5, 3)


def test_dates_with_slashes_are_cut_without_a_pattern(spark, scratch):
    assert "split(" not in plan(C.parsed_dates(C.read_raw(spark, folder(spark, scratch))))


def test_areas_and_statuses_are_counted_before_their_texts_are_cleaned(spark, scratch):
    counts = C.dashboard_counts(spark, folder(spark, scratch))
    assert re.search(r"Aggregate \[bairro#\d+, situacao#\d+\]", plan(counts))
    assert sorted(map(tuple, counts.collect())) == [("ALTO", "ATENDIDA", 3), ("BAIXO", "ATENDIDA", 2)]


def test_two_clusterings_are_compared_over_one_reading_of_the_tickets(spark, monkeypatch):
    read = []
    points = spark.createDataFrame([(f"A{i}", i, float(i), float(i % 3), float(i)) for i in range(12)],
                                   "area string, volume long, backlog_pct double, z_rate double, z_volume double")
    monkeypatch.setattr(A, "standardise_area_metrics", lambda *args: read.append(args) or points)
    assert sum(row["areas"] for row in A.cluster_agreement(spark, "").collect()) == 12
    assert len(read) == 1


def test_both_training_sets_come_from_one_kept_cleaning_pass(spark, scratch):
    prep = M.Prepared(spark, folder(spark, scratch))
    assert "InMemoryRelation" in plan(prep.bottleneck) and "InMemoryRelation" in plan(prep.resolution)
    assert prep.bottleneck.count() == prep.resolution.count() == 5


def test_answers_use_the_dictionaries_at_hand(spark, scratch, monkeypatch):
    requests = spark.createDataFrame([(1, None, "PODA", 2024, 2, 10)], "request_ref bigint, bairro string, servico string, ano int, mes int, dia int")
    requests.write.parquet(f"{folder(spark, scratch)}/score_requests.parquet")
    scored = spark.createDataFrame([(1, "missing", None, None)], "request_ref bigint, reason string, bottleneck_pred int, days_pred double")
    read, read_raw = [], C.read_raw
    monkeypatch.setattr(C, "read_raw", lambda *args: read.append(args) or read_raw(*args))
    monkeypatch.setattr(M, "shipped_models", lambda *args: (None, None, None))
    monkeypatch.setattr(M, "score", lambda *args: scored)
    assert M.answer_requests(spark, scratch).first()["message"] == M.ANSWERS["missing"]
    assert len(read) == 1
