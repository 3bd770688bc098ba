"""Feature aliases, quality report, answers, backtest and training from a folder on small invented tickets."""

from __future__ import annotations

import os
import random
from datetime import datetime

from pyspark.ml import PipelineModel
from civitas.plans import aliases, models, quality
from civitas.plans.cleaning import bottleneck_rows

RAW = ("source_file string, data_demanda string, data_ult_situacao string, bairro string, gruposervico_descricao string, servico_descricao string, "
       "logradouro string, situacao string, latitude double, longitude double")
ROWS = [
    ("a.csv", "2024-05-06 10:00:00", "2024-05-01", "X", "PODA", None, None, "ATENDIDA", 1.0, 2.0),
    ("a.csv", "2024-05-06 10:00:00", "2024-05-01", "X", "PODA", None, None, "ATENDIDA", 1.0, 2.0),
    ("a.csv", "lixo", None, None, "PODA", None, None, None, None, 2.0),
    ("b.csv", "1998-01-02", "1998-01-02", "Y", None, None, None, "PENDENTE", 1.0, None),
]


def test_features_are_found_by_name_or_derived(spark):
    raw = spark.createDataFrame(ROWS, RAW)
    assert [tuple(r) for r in aliases.resolved_features(raw.limit(3)).distinct().orderBy("area").collect()] == [
        (None, "PODA", None, None, None, None, None, None), ("X", "PODA", 5, 6, 2, 0, 19, 1)]
    asked = spark.createDataFrame([("X", "s", 13, 40), (None, "s", 0, 1), ("Z", None, None, 2)], "BAIRRO string, Servico string, mes int, dia int")
    assert [tuple(r) for r in aliases.resolved_features(asked).collect()] == [
        ("X", "s", 13, 40, 5, None, None, 0), (None, "s", 0, 1, 0, None, None, 0), ("Z", None, None, 2, None, None, None, None)]


def test_quality_report_and_unfit_rows(spark):
    raw = spark.createDataFrame(ROWS, RAW)
    report = {row["source_file"]: tuple(row)[1:] for row in quality.defects_per_file(raw).collect()}
    # rows, no date, no area, no category, no status, outside years, ends before start, no location, copies, usable
    assert report == {"a.csv": (3, 1, 1, 0, 1, 0, 2, 1, 1, 2), "b.csv": (1, 0, 0, 1, 0, 1, 0, 1, 0, 0)}
    unfit = {row["source_file"]: row["reasons"] for row in quality.unfit_rows(raw).collect()}
    assert unfit == {"a.csv": ["no_demand_date", "no_area", "no_status"], "b.csv": ["no_category"]}
    assert sum(r[-1] for r in report.values()) == bottleneck_rows(raw).count()


def test_answers_in_words(spark):
    scored = spark.createDataFrame(
        [(1, "missing", None, None), (2, "unseen_area", None, None), (3, "unseen_category", None, None), (4, None, 1, 12.34), (5, None, 0, 3.0)],
        "request_ref long, reason string, bottleneck_pred int, days_pred double")
    asked = spark.createDataFrame([(1, None, "s"), (2, "new", "s"), (3, "old", "s"), (4, "old", "s"), (5, "old", "s")], "request_ref long, bairro string, servico string")
    dicts = spark.createDataFrame([("bottleneck_area", "old", 0), ("bottleneck_category", "s", 0)], "dictionary string, value string, code int")
    got = {row["request_ref"]: (row["message"], row["estimate"]) for row in models.with_messages(scored, asked, dicts).collect()}
    assert got == {
        1: (models.ANSWERS["missing"], None),
        2: ("Atenção: A combinação new / s não possui histórico suficiente (ML1).", None),
        3: ("Atenção: A combinação old / s não possui histórico suficiente (ML2).", None),
        4: (models.ANSWERS[1], "12.3 Dias"),
        5: (models.ANSWERS[0], "3.0 Dias"),
    }


def test_training_from_a_folder_saves_models_that_load(spark, scratch):
    draw = random.Random(1)
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.mkdir(folder)
    with open(os.path.join(folder, "2024.csv"), "w", encoding="utf-8") as fh:
        fh.write("DATA_DEMANDA;DATA_ULT_SITUACAO;BAIRRO;GRUPOSERVICO_DESCRICAO;SITUACAO\n")
        for _ in range(300):
            day = draw.randrange(1, 20)
            fh.write(f"2024-{draw.randrange(1, 13):02d}-{day:02d};2024-12-{day:02d};{draw.choice(['SÃO', 'IPÊ'])};PODA;{draw.choice(['ATENDIDA', 'PENDENTE'])}\n")
    report = models.train_from_folder(spark, folder, out, {"maxIter": 2}, {"numTrees": 2, "maxDepth": 3}).collect()
    assert [(row["model"], row["split"]) for row in report] == [(m, s) for m in ("bottleneck", "resolution") for s in ("train", "test")]
    assert report[0]["set_rows"] == 300 == report[0]["rows"] + report[1]["rows"]
    assert 0 <= report[1]["accuracy"] <= 1 and report[3]["mae"] >= 0 and report[0]["mae"] is None
    model, dicts = models.load_latest_model(spark, f"{out}/models/{models.BOTTLENECK_MODEL}")
    assert isinstance(model, PipelineModel)
    assert {(row["dictionary"], row["value"]) for row in dicts.collect()} == {
        ("bottleneck_area", "SÃO"), ("bottleneck_area", "IPÊ"), ("bottleneck_category", "PODA")}
