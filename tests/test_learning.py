"""Splits, samples, dictionaries, reports and scoring checks of the learning layer."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from civitas.operators import learning as L
from civitas.plans import models as M


def test_split_is_a_function_of_the_row(spark):
    rows = [(i % 97, f"a{i % 13}") for i in range(20000)]
    df = spark.createDataFrame(rows, "k int, a string")
    one = {tuple(r) for r in df.repartition(3).withColumn("t", L.test_flag(["k", "a"])).collect()}
    two = {tuple(r) for r in df.repartition(11).withColumn("t", L.test_flag(["k", "a"])).collect()}
    assert one == two
    share = df.withColumn("t", L.test_flag(["k", "a"]).cast("int")).agg(F.avg("t")).first()[0]
    assert share == pytest.approx(0.2, abs=0.05)


def test_split_share_on_distinct_rows(spark):
    df = spark.range(50000).withColumn("v", F.col("id") * 7)
    share = df.withColumn("t", L.test_flag(["id", "v"]).cast("int")).agg(F.avg("t")).first()[0]
    assert share == pytest.approx(0.2, abs=0.01)


def test_sample_is_repeatable_and_sized(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 17)
    a = [tuple(r) for r in L.sample_rows(df.repartition(2), 150).collect()]
    b = [tuple(r) for r in L.sample_rows(df.repartition(9), 150).collect()]
    assert a == b and len(a) == 150 and [r[0] for r in a] == list(range(1, 151))
    assert L.sample_rows(df.limit(20), 150).count() == 20


def test_dictionary_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "Á", "B", None, "a"]], "v string")
    got = [(r["value"], r["code"]) for r in L.fit_dictionary(df, "v", "d").orderBy("code").collect()]
    assert got == [("B", 0), ("a", 1), ("b", 2), ("Á", 3)]


def test_dictionaries_fitted_together_each_start_at_zero(spark):
    left = spark.createDataFrame([(v,) for v in ["z", "m", None, "m", "a"]], "v string")
    right = spark.createDataFrame([(v,) for v in ["m", "c", "c", "b"]], "w string")
    got = sorted((r["dictionary"], r["value"], r["code"]) for r in L.fit_dictionaries([(left, "v", "l"), (right, "w", "r")]).collect())
    assert got == [("l", "a", 0), ("l", "m", 1), ("l", "z", 2), ("r", "b", 0), ("r", "c", 1), ("r", "m", 2)]
    alone = sorted((r["dictionary"], r["value"], r["code"]) for r in L.fit_dictionary(right, "w", "r").collect())
    assert alone == [g for g in got if g[0] == "r"]


def brute_report(pairs):
    out = {}
    for c in (0, 1):
        tp = sum(1 for y, p in pairs if y == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for y, _ in pairs if y == c)
        pr = tp / pred if pred else 0.0
        rc = tp / sup if sup else 0.0
        out[str(c)] = (pr, rc, 2 * pr * rc / (pr + rc) if pr + rc else 0.0, sup)
    return out


def test_classification_report_matches_brute_force(spark):
    pairs = [(1, 1)] * 5 + [(1, 0)] * 3 + [(0, 0)] * 10 + [(0, 1)] * 2
    df = spark.createDataFrame([(y, float(p)) for y, p in pairs], "label int, prediction double")
    rows = {r["class"]: r for r in L.classification_report(df, "label")}
    for c, (pr, rc, f1, sup) in brute_report(pairs).items():
        assert (rows[c]["precision"], rows[c]["recall"], rows[c]["f1"], rows[c]["support"]) == pytest.approx((pr, rc, f1, sup))
    assert rows["0"]["accuracy"] == pytest.approx(15 / 20)
    assert rows["macro avg"]["f1"] == pytest.approx((rows["0"]["f1"] + rows["1"]["f1"]) / 2)


def test_undefined_precision_is_zero(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0)], "label int, prediction double")
    rows = {r["class"]: r for r in L.classification_report(df, "label")}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0


def test_regression_report(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "y double, p double")
    r = L.regression_report(df, "y", "p")
    assert r["mae"] == pytest.approx(2 / 3) and r["r2"] == pytest.approx(1 - 2 / 8)


def test_validation_reasons(spark):
    train = spark.createDataFrame([("ALTO", "DRENAGEM"), ("BAIXO", "PODA")], "area string, category string")
    res = spark.createDataFrame([("ALTO", "DRENAGEM"), ("BAIXO", "OUTRA")], "area string, category string")
    req = spark.createDataFrame(
        [(1, "ALTO", "DRENAGEM", 2024, 2, 10), (2, None, "DRENAGEM", 2024, 1, 1), (3, "ALTO", "DRENAGEM", 2024, 2, 30),
         (4, "NOVO", "DRENAGEM", 2024, 1, 1), (5, "BAIXO", "PODA", 2024, 1, 1), (6, "alto", "DRENAGEM", 2024, 1, 1),
         (7, "", "DRENAGEM", 2024, 1, 1)],
        "request_ref bigint, bairro string, servico string, ano int, mes int, dia int",
    )
    got = {r["request_ref"]: (r["reason"], r["request_date"]) for r in M.validated(req, train, res).collect()}
    assert got == {1: (None, date(2024, 2, 10)), 2: ("missing", None), 3: ("invalid_date", None), 4: ("unseen_area", None),
                   5: ("unseen_category", None), 6: ("unseen_area", None), 7: ("missing", None)}


def test_linear_contributions_add_up_to_log_odds(spark):
    rows = [(datetime(2024, 1 + i % 12, 1 + i % 28, 8), f"A{i % 5}", f"C{i % 3}", "PENDENTE" if i % 4 == 0 else "ATENDIDA",
             1 + i % 12, i % 7, 1 if i % 4 == 0 else 0) for i in range(600)]
    bottleneck = spark.createDataFrame(rows, "demand_ts timestamp, area string, category string, status string, month int, weekday_num int, bottleneck bigint")

    class Prep:
        pass

    prep = Prep()
    prep.dicts = M.dictionaries_of(bottleneck, bottleneck)
    prep.clf = M.classifier_frame(bottleneck, prep.dicts).cache()
    contrib = M.linear_attribution_of(prep)
    model = M.train_bottleneck(prep, "logistic_regression")
    lr = model.stages[-1]
    train = prep.clf.where(~F.col("in_test"))
    means = train.agg(*[F.avg(c).alias(c) for c in L.CLASSIFIER_FEATURES]).first()
    at_means = lr.intercept + sum(w * means[f] for w, f in zip(lr.coefficients.toArray(), L.CLASSIFIER_FEATURES))
    per_row = {r["row_id"]: r["s"] for r in contrib.groupBy("row_id").agg(F.sum("contribution").alias("s")).collect()}
    values = contrib.groupBy("row_id").pivot("feature", list(L.CLASSIFIER_FEATURES)).agg(F.first("value")).collect()
    for r in values[:50]:
        log_odds = lr.intercept + sum(w * r[f] for w, f in zip(lr.coefficients.toArray(), L.CLASSIFIER_FEATURES))
        assert per_row[r["row_id"]] + at_means == pytest.approx(log_odds, abs=1e-9)


def test_importance_needs_a_row_for_each_day_and_place_only(spark):
    rows = spark.range(3000).select(
        (F.lit(datetime(2024, 1, 1)) + F.make_dt_interval(F.col("id") % 60 * 5, F.col("id") % 24)).alias("demand_ts"),
        F.concat(F.lit("A"), F.col("id") % 5).alias("area"), F.concat(F.lit("C"), F.col("id") % 3).alias("category"),
        F.when(F.pmod(F.xxhash64("id"), F.lit(3)) == 0, "PENDENTE").otherwise("ATENDIDA").alias("status"),
    ).withColumns({"month": F.month("demand_ts"), "weekday_num": F.weekday("demand_ts"), "bottleneck": (F.col("status") == "PENDENTE").cast("long")})
    assert M.counted_tickets(rows).agg(F.sum("tickets"), F.count("*") <= 60 * 2 * 2).first()[:] == (3000, True)

    class Prep:
        dicts = M.dictionaries_of(rows, rows)
        clf = M.classifier_frame(rows, dicts).cache()

    expected = {r[0]: r[1] for r in M.linear_attribution_of(Prep).groupBy("feature").agg(F.avg(F.abs("contribution"))).collect()}
    got = {r["feature"]: r["mean_abs"] for r in M.mean_contributions(rows).collect()}
    assert len(got) == 8 and got == pytest.approx(expected, rel=1e-3, abs=1e-6)


def test_each_feature_is_permuted_alone(spark):
    rows = spark.range(1, 201).select(F.col("id").alias("pos"), F.col("id").cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"), "id")
    versions = {None: [], "a": [], "b": []}
    for r in M.permuted(rows, ["a", "b"], "id", seed=1).orderBy("id").collect():
        versions[r["permuted"]].append((r["a"], r["b"]))
    plain = [(float(i), float(i % 7)) for i in range(1, 201)]
    assert versions[None] == plain
    for at, name in enumerate("ab"):
        column, other = ([v[i] for v in versions[name]] for i in (at, 1 - at))
        assert other == [v[1 - at] for v in plain]
        assert column != [v[at] for v in plain] and sorted(column) == sorted(v[at] for v in plain)


def test_equal_rows_are_learned_as_one_with_their_weight(spark):
    rows = spark.range(900).select(*[(F.pmod(F.xxhash64(F.col("id") % 100, F.lit(f)), F.lit(5))).cast("double").alias(f) for f in "abc"])
    rows = rows.withColumn("y", (F.col("a") > F.col("b")).cast("int"))
    tree = L.fit(L.classifier("boosted_trees", maxIter=2, maxDepth=3), rows, "abc", "y").stages[-1]
    plain = L.classifier("boosted_trees", maxIter=2, maxDepth=3).setLabelCol("y").fit(L.assembler("abc").transform(rows))
    root = tree.trees[0]._call_java("rootNode").impurityStats()
    assert root.count() == 900 and root.rawCount() <= 100
    got, expected = (m.transform(L.assembler("abc").transform(rows.distinct())).orderBy(*"abc").collect() for m in (tree, plain))
    assert [r["probability"][1] for r in got] == pytest.approx([r["probability"][1] for r in expected])


def test_classifiers_score_after_a_table_was_observed(spark):
    rows = spark.range(300).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 7 > 3).cast("int").alias("y"))
    rows.observe(Observation("seen"), F.count(F.lit(1)).alias("n")).count()
    for kind, small in (("logistic_regression", {}), ("random_forest", {"numTrees": 3, "maxDepth": 3})):
        scored = L.fit(L.classifier(kind, **small), rows, ["a"], "y").transform(L.assembler(["a"]).transform(rows).drop("features"))
        assert scored.where("prediction = y").count() == 300


def test_regressors_learn_the_mean_label_of_equal_rows(spark):
    rows = spark.range(2000).select((F.col("id") % 9).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"),
                                    (F.pmod(F.xxhash64("id"), F.lit(50)) + F.col("id") % 9).alias("y"))
    plain_rows, features = L.assembler("ab").transform(rows), rows.select("a", "b").distinct()
    for kind, small in (("boosted_trees", {"maxIter": 3, "maxDepth": 3}), ("decision_tree", {"maxDepth": 4}), ("linear_regression", {})):
        got = L.fit(L.regressor(kind, **small), rows, "ab", "y")
        if kind == "decision_tree":
            assert got.stages[-1]._call_java("rootNode").impurityStats().rawCount() == 45
        plain = L.regressor(kind, **small).setLabelCol("y").fit(plain_rows)
        one, two = (m.orderBy("a", "b").collect() for m in (got.transform(features), plain.transform(L.assembler("ab").transform(features))))
        assert [r["prediction"] for r in one] == pytest.approx([r["prediction"] for r in two])


def test_forests_side_by_side_are_one_forest_of_all_trees(spark, scratch, monkeypatch):
    monkeypatch.setattr(L, "FOREST_ROWS", 500)
    rows = spark.range(2000).select((F.col("id") % 9).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"), (F.col("id") % 9 * 3).alias("y"))
    model = L.fit(L.regressor("random_forest", numTrees=10), rows, "ab", "y")
    forests = model.stages[1:-1]
    assert [m.getNumTrees for m in forests] == [3, 3, 2, 2]
    model.write().save(f"{scratch}/model")
    features = rows.select("a", "b").distinct()
    scored = PipelineModel.load(f"{scratch}/model").transform(features)
    assert scored.columns == ["a", "b", "features", "prediction"]
    for row in scored.collect():
        assert row["prediction"] == pytest.approx(sum(tree.predict(row["features"]) for m in forests for tree in m.trees) / 10)
        assert row["prediction"] == pytest.approx(3 * row["a"], abs=0.5)
