"""Training, comparison, scoring and explanation of the two ticket models.

- Bottleneck classifier: will a ticket wait in the queue (status PENDENTE, PREPARACAO or
  CADASTRADA)?  Boosted trees, 100 rounds, on calendar and place features.
- Days-to-resolve regressor: how many whole days until a resolved ticket closed?  Random
  forest, 150 trees of depth at most 15.

Fitted models are saved with their label dictionaries as a new version under the model
folder; scoring loads the newest saved version of the same data folder, fitting it first
when there is none.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions import dates as D
from civitas.operators import learning as L
from civitas.operators.attribution import Tree, attribute, saved_trees
from civitas.operators.relational import row_positions
from civitas.plans import cleaning as C
from civitas.plans import ingest
from civitas.session import run_id, work_path
from civitas.sources import tables

log = logging.getLogger(__name__)

REQUESTS_TABLE = "score_requests"

# Stated error margin of a days-to-resolve prediction, in days.
DAYS_MARGIN = 4.0

BOTTLENECK_MODEL = "bottleneck_classifier"
RESOLUTION_MODEL = "resolution_regressor"

SPLIT_COLS_BOTTLENECK = ("demand_ts", "area", "category", "status", "month", "weekday_num", "bottleneck")
SPLIT_COLS_RESOLUTION = ("demand_ts", "last_status_ts", "area", "category", "status", "days", "month", "year", "weekday_num")


# ---------------------------------------------------------------------------- data


def dictionaries_of(bottleneck: DataFrame, resolution: DataFrame) -> DataFrame:
    """The four label dictionaries: area and category codes of each training set."""
    return L.fit_dictionaries(
        [
            (bottleneck, "area", "bottleneck_area"),
            (bottleneck, "category", "bottleneck_category"),
            (resolution, "area", "resolution_area"),
            (resolution, "category", "resolution_category"),
        ]
    )


def _dict(dicts: DataFrame, name: str) -> DataFrame:
    return dicts.where(F.col("dictionary") == name).select("value", "code")


def split_rows(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    return rows.withColumn("in_test", L.test_flag(cols))


def classifier_frame(bottleneck: DataFrame, dicts: DataFrame) -> DataFrame:
    rows = split_rows(bottleneck, SPLIT_COLS_BOTTLENECK)
    return L.feature_rows(rows, _dict(dicts, "bottleneck_area"), _dict(dicts, "bottleneck_category"))


def regressor_frame(resolution: DataFrame, dicts: DataFrame) -> DataFrame:
    rows = split_rows(resolution, SPLIT_COLS_RESOLUTION)
    return L.feature_rows(rows, _dict(dicts, "resolution_area"), _dict(dicts, "resolution_category"))


class Prepared:
    """Training sets, dictionaries and feature frames of one data folder, built once.

    The feature frames are persisted (memory, spilling to disk) because every model makes
    many passes over them; lost blocks are recomputed from the plan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, written: tuple[DataFrame, DataFrame] | None = None):
        """``written``: stored bottleneck and resolution training sets to use instead of the raw tickets."""
        self.spark = spark
        self.data_dir = data_dir
        if written is None:
            written = C.training_rows(C.read_raw(spark, data_dir))
        self.bottleneck, self.resolution = written
        self.dicts = dictionaries_of(self.bottleneck, self.resolution).persist(StorageLevel.MEMORY_AND_DISK)
        # Known to be small from here on, so that tickets get their codes without a shuffle.
        self.dicts.count()
        self._clf = None
        self._reg = None

    @property
    def clf(self) -> DataFrame:
        if self._clf is None:
            self._clf = classifier_frame(self.bottleneck, self.dicts).persist(StorageLevel.MEMORY_AND_DISK)
        return self._clf

    @property
    def reg(self) -> DataFrame:
        if self._reg is None:
            self._reg = regressor_frame(self.resolution, self.dicts).persist(StorageLevel.MEMORY_AND_DISK)
        return self._reg


def model_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Model folder for one state of one data folder's tickets.

    The path and the table's signature are hashed: when the tickets change, models fitted on the old ones are
    not found any more and new ones are fitted, so codes and known values always agree with the data.
    """
    state = tables.content_signature(spark, tables.table_path(data_dir, C.RAW_TABLE))
    key = hashlib.sha1(repr((data_dir.rstrip("/"), state)).encode()).hexdigest()[:12]
    base = out_dir.rstrip("/") if out_dir else work_path(spark, "models")
    return f"{base}/{key}"


def save_model(model: PipelineModel, dicts: DataFrame, path: str) -> str:
    """Save a fitted model and its dictionaries as a new version folder ``v=<run id>``."""
    version = f"{path.rstrip('/')}/{tables.VERSION_PREFIX}{run_id()}"
    model.write().save(f"{version}/model")
    dicts.write.mode("errorifexists").parquet(f"{version}/dictionaries")
    return version


def load_latest_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame] | None:
    """The newest complete saved version (model and dictionaries), or None."""
    version = tables.latest_version(spark, path, marker="dictionaries/_SUCCESS")
    if version is None:
        return None
    return PipelineModel.load(f"{version}/model"), spark.read.parquet(f"{version}/dictionaries")


# ---------------------------------------------------------------------------- training


def train_bottleneck(prep: Prepared, kind: str = "boosted_trees", **overrides) -> PipelineModel:
    train = prep.clf.where(~F.col("in_test"))
    n = train.count() if kind == "logistic_regression" else None
    return L.fit(L.classifier(kind, n_rows=n, **overrides), train, L.CLASSIFIER_FEATURES, "bottleneck")


def train_resolution(prep: Prepared, kind: str = "random_forest", **overrides) -> PipelineModel:
    train = prep.reg.where(~F.col("in_test"))
    return L.fit(L.regressor(kind, **overrides), train, L.REGRESSOR_FEATURES, "days")


def shipped_models(prep: Prepared, out_dir: str | None = None) -> tuple[PipelineModel, PipelineModel, DataFrame]:
    """The two shipped models and their dictionaries: the newest saved version of this data
    folder's models, else fitted now and saved. Each model keeps the dictionaries saved with it."""
    root = model_root(prep.spark, prep.data_dir, out_dir)
    clf = load_latest_model(prep.spark, f"{root}/{BOTTLENECK_MODEL}")
    reg = load_latest_model(prep.spark, f"{root}/{RESOLUTION_MODEL}")
    if clf is None:
        model = train_bottleneck(prep)
        save_model(model, prep.dicts, f"{root}/{BOTTLENECK_MODEL}")
        clf = (model, prep.dicts)
    if reg is None:
        model = train_resolution(prep)
        save_model(model, prep.dicts, f"{root}/{RESOLUTION_MODEL}")
        reg = (model, prep.dicts)
    own = [saved[1].where(F.col("dictionary").startswith(name)) for saved, name in ((clf, "bottleneck"), (reg, "resolution"))]
    return clf[0], reg[0], own[0].unionByName(own[1])


_REPORT_SCHEMA = "split string, class string, precision double, recall double, f1 double, support bigint, accuracy double"


def train_bottleneck_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the shipped classifier on train rows, save it with its dictionaries and report
    per-class quality on train and test rows."""
    prep = Prepared(spark, data_dir)
    model = train_bottleneck(prep)
    saved = save_model(model, prep.dicts, f"{model_root(spark, data_dir, out_dir)}/{BOTTLENECK_MODEL}")
    log.info("bottleneck classifier saved to %s", saved)
    rows = []
    for split, flag in (("train", False), ("test", True)):
        scored = model.transform(prep.clf.where(F.col("in_test") == flag))
        rows += L.classification_report(scored, "bottleneck", split=split)
    return spark.createDataFrame([tuple(r[k] for k in ("split", "class", "precision", "recall", "f1", "support", "accuracy")) for r in rows], _REPORT_SCHEMA)


def train_from_folder(spark: SparkSession, folder: str, out_dir: str | None = None, classifier: dict | None = None,
                      regressor: dict | None = None) -> DataFrame:
    """The whole job from a folder of export CSV files to two saved models, and their quality.

    Both training sets are written as new versions, the models learn from the written sets alone, and each is saved with its
    dictionaries.  ``classifier`` and ``regressor`` override parameters of the models.  One row per model and split: ``set_rows``
    of its whole training set, ``rows`` of the split, and accuracy or mean absolute error and R²; figures of an empty
    split, or of a model without train rows, are null.
    """
    bottleneck, resolution = ingest.training_sets(spark, folder, out_dir)
    prep = Prepared(spark, folder, (bottleneck, resolution))
    root = f"{out_dir.rstrip('/')}/models" if out_dir else work_path(spark, "models", "from_folder")
    out = []
    for name, frame, label, train, place in (
        ("bottleneck", prep.clf, "bottleneck", lambda: train_bottleneck(prep, **(classifier or {})), BOTTLENECK_MODEL),
        ("resolution", prep.reg, "days", lambda: train_resolution(prep, **(regressor or {})), RESOLUTION_MODEL),
    ):
        sizes = {row["in_test"]: row["count"] for row in frame.groupBy("in_test").count().collect()}
        model = train() if sizes.get(False) else None
        if model is not None:
            own = prep.dicts.where(F.col("dictionary").startswith(name))
            log.info("%s model saved to %s", name, save_model(model, own, f"{root}/{place}"))
        for split, flag in (("train", False), ("test", True)):
            accuracy = mae = r2 = None
            if model is not None and sizes.get(flag):
                scored = model.transform(frame.where(F.col("in_test") == flag))
                if name == "bottleneck":
                    accuracy = scored.agg(F.avg((F.col(label) == F.col("prediction")).cast("double"))).first()[0]
                else:
                    report = L.regression_report(scored, label)
                    mae, r2 = report["mae"], report["r2"]
            out.append((name, split, sum(sizes.values()), sizes.get(flag, 0), accuracy, mae, r2))
    return spark.createDataFrame(out, "model string, split string, set_rows long, rows long, accuracy double, mae double, r2 double")


CLASSIFIER_KINDS = ("random_forest", "decision_tree", "logistic_regression", "boosted_trees")
REGRESSOR_KINDS = ("random_forest", "decision_tree", "linear_regression", "boosted_trees")


def compare_bottleneck_models(spark: SparkSession, data_dir: str, kinds: Sequence[str] = CLASSIFIER_KINDS) -> DataFrame:
    """Train and test accuracy and macro f1 of each classifier family."""
    prep = Prepared(spark, data_dir)
    out = []
    for kind in kinds:
        model = train_bottleneck(prep, kind)
        for split, flag in (("train", False), ("test", True)):
            report = L.classification_report(model.transform(prep.clf.where(F.col("in_test") == flag)), "bottleneck", split=split)
            macro = next(r for r in report if r["class"] == "macro avg")
            out.append((kind, split, macro["accuracy"], macro["f1"]))
    return spark.createDataFrame(out, "model string, split string, accuracy double, macro_f1 double")


def train_resolution_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the shipped regressor on train rows, save it and report MAE and R² per split."""
    prep = Prepared(spark, data_dir)
    model = train_resolution(prep)
    saved = save_model(model, prep.dicts, f"{model_root(spark, data_dir, out_dir)}/{RESOLUTION_MODEL}")
    log.info("resolution regressor saved to %s", saved)
    out = []
    for split, flag in (("train", False), ("test", True)):
        r = L.regression_report(model.transform(prep.reg.where(F.col("in_test") == flag)), "days")
        out.append((split, r["rows"], r["mae"], r["r2"]))
    return spark.createDataFrame(out, "split string, rows bigint, mae double, r2 double")


def compare_resolution_models(spark: SparkSession, data_dir: str, kinds: Sequence[str] = REGRESSOR_KINDS) -> DataFrame:
    prep = Prepared(spark, data_dir)
    out = []
    for kind in kinds:
        model = train_resolution(prep, kind)
        for split, flag in (("train", False), ("test", True)):
            r = L.regression_report(model.transform(prep.reg.where(F.col("in_test") == flag)), "days")
            out.append((kind, split, r["mae"], r["r2"]))
    return spark.createDataFrame(out, "model string, split string, mae double, r2 double")


def label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = C.read_raw(spark, data_dir)
    return dictionaries_of(C.bottleneck_rows(raw), C.resolution_rows(raw))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(C.bottleneck_rows(C.read_raw(spark, data_dir)), SPLIT_COLS_BOTTLENECK)


def explain_sample(spark: SparkSession, data_dir: str, n: int = 150) -> DataFrame:
    """A reproducible sample of ``n`` test rows to explain (150 or 250; 100 for background)."""
    test = train_test_split(spark, data_dir).where(F.col("in_test"))
    return L.sample_rows(test, n, cols=["demand_ts", "area", "category", "bottleneck", "status", "month", "weekday_num"]).select(
        "sample_pos", "demand_ts", "area", "category", "bottleneck"
    )


# ---------------------------------------------------------------------------- scoring


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, REQUESTS_TABLE)


def known_values(bottleneck: DataFrame, resolution: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` present in both training sets."""
    a = bottleneck.where(F.col(col).isNotNull()).select(col).distinct()
    b = resolution.where(F.col(col).isNotNull()).select(col).distinct()
    return a.join(b, col, "left_semi")


def validated(requests: DataFrame, bottleneck: DataFrame, resolution: DataFrame) -> DataFrame:
    """Requests with the first reason they cannot be scored (null when valid) and their date."""
    # The few places that occur, found in one pass over each training set.
    bottleneck, resolution = (rows.select("area", "category").distinct().checkpoint() for rows in (bottleneck, resolution))
    areas = known_values(bottleneck, resolution, "area").select(F.col("area").alias("bairro"), F.lit(True).alias("_area_ok"))
    cats = known_values(bottleneck, resolution, "category").select(F.col("category").alias("servico"), F.lit(True).alias("_cat_ok"))
    date = D.make_date_or_null("ano", "mes", "dia")
    missing = (
        F.col("bairro").isNull() | F.col("servico").isNull() | F.col("ano").isNull() | F.col("mes").isNull()
        | F.col("dia").isNull() | (F.col("bairro") == "") | (F.col("servico") == "")
    )
    checked = requests.join(areas, "bairro", "left").join(cats, "servico", "left").withColumn("_date", date)
    reason = (
        F.when(missing, "missing")
        .when(F.col("_date").isNull(), "invalid_date")
        .when(F.col("_area_ok").isNull(), "unseen_area")
        .when(F.col("_cat_ok").isNull(), "unseen_category")
    )
    return checked.select(
        "request_ref", "bairro", "servico", "ano", "mes", "dia",
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_date")).alias("request_date"),
    )


def validate_score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reason each request cannot be scored; rejected and valid requests are written apart."""
    raw = C.read_raw(spark, data_dir)
    # One row per request; materialised once for the two written parts and the result.
    checked = validated(read_requests(spark, data_dir), C.bottleneck_rows(raw), C.resolution_rows(raw)).checkpoint()
    base = f"{out_dir.rstrip('/')}/requests" if out_dir else work_path(spark, "requests")
    tables.write_version(checked.where(F.col("reason").isNotNull()), f"{base}/rejected")
    tables.write_version(checked.where(F.col("reason").isNull()), f"{base}/valid")
    return checked.select("request_ref", "reason", "request_date")


def score(checked: DataFrame, clf: PipelineModel, reg: PipelineModel, dicts: DataFrame) -> DataFrame:
    """Predict bottleneck and days for valid requests; rejected ones keep null predictions."""
    valid = checked.where(F.col("reason").isNull()).select(
        "request_ref", F.col("bairro").alias("area"), F.col("servico").alias("category"),
        F.col("request_date").cast("timestamp").alias("demand_ts"),
    )
    feats_c = L.feature_rows(valid, _dict(dicts, "bottleneck_area"), _dict(dicts, "bottleneck_category"))
    pred_c = clf.transform(feats_c).select("request_ref", F.col("prediction").cast("int").alias("bottleneck_pred"))
    feats_r = L.feature_rows(valid, _dict(dicts, "resolution_area"), _dict(dicts, "resolution_category"))
    pred_r = reg.transform(feats_r).select("request_ref", F.col("prediction").alias("days_pred"))
    preds = pred_c.join(pred_r, "request_ref")
    return checked.select("request_ref", "reason").join(preds, "request_ref", "left").select(
        "request_ref",
        "reason",
        "bottleneck_pred",
        "days_pred",
        F.greatest(F.lit(0.0), F.col("days_pred") - DAYS_MARGIN).alias("days_low"),
        (F.col("days_pred") + DAYS_MARGIN).alias("days_high"),
    )


def score_requests_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every request with the shipped models (loaded once); rejected requests are
    written apart with their reason."""
    return score_requests(Prepared(spark, data_dir), out_dir)


def score_requests(prep: Prepared, out_dir: str | None = None) -> DataFrame:
    spark = prep.spark
    clf, reg, dicts = shipped_models(prep, out_dir)
    checked = validated(read_requests(spark, prep.data_dir), prep.bottleneck, prep.resolution).checkpoint()
    base = f"{out_dir.rstrip('/')}/requests" if out_dir else work_path(spark, "requests")
    tables.write_version(checked.where(F.col("reason").isNotNull()), f"{base}/rejected")
    return score(checked, clf, reg, dicts)


# Answers to the person who asks, by reason of rejection or by predicted class.
ANSWERS = {
    "missing": "Preencha todos os campos do formulário para o processamento.",
    "invalid_date": "Data inválida. Verifique se o dia existe no mês selecionado (ex: Fevereiro não tem dia 30).",
    1: "Atenção ao Status da Denúncia",
    0: "Fluxo Normal Confirmado",
}


def with_messages(scored: DataFrame, requests: DataFrame, dicts: DataFrame) -> DataFrame:
    """Scored requests with a readable ``message`` and the ``estimate`` of days; unknown places name the model that lacks them."""
    known = requests.select("request_ref", "bairro", "servico")
    for column, name in (("bairro", "bottleneck_area"), ("servico", "bottleneck_category")):
        known = known.join(_dict(dicts, name).select(F.col("value").alias(column), F.lit(True).alias(name)), column, "left")
    model = F.when(F.col("bottleneck_area").isNull() | F.col("bottleneck_category").isNull(), "ML1").otherwise("ML2")
    unseen = F.concat(F.lit("Atenção: A combinação "), "bairro", F.lit(" / "), "servico", F.lit(" não possui histórico suficiente ("), model, F.lit(")."))
    message = F.when(F.col("reason").isin("unseen_area", "unseen_category"), unseen)
    for key, text in ANSWERS.items():
        message = message.when(F.col("reason") == key if isinstance(key, str) else F.col("bottleneck_pred") == key, text)
    return scored.join(known, "request_ref").select(
        "request_ref", "reason", "bottleneck_pred", "days_pred", message.alias("message"),
        F.when(F.col("days_pred").isNotNull(), F.format_string("%.1f Dias", "days_pred")).alias("estimate"),
    )


def answer_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readable answer to every scoring request."""
    prep = Prepared(spark, data_dir)
    return with_messages(score_requests(prep, out_dir), read_requests(spark, data_dir), prep.dicts)


# ---------------------------------------------------------------------------- explanation


def linear_contributions(model: PipelineModel, means: Row) -> Column:
    """An array with each feature's ``value`` and its ``contribution``: coefficient x (value - train mean)."""
    coef = model.stages[-1].coefficients.toArray().tolist()
    return F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"),
                 (F.lit(coef[i]) * (F.col(f) - F.lit(means[f]))).alias("contribution"))
        for i, f in enumerate(L.CLASSIFIER_FEATURES)
    ])


def linear_attribution_of(prep: Prepared) -> DataFrame:
    """Per test row and feature: coefficient x (value - train mean) of the logistic model, on
    the log-odds scale; a row's contributions plus the model's value at the means give its
    log-odds."""
    model = train_bottleneck(prep, "logistic_regression")
    train = prep.clf.where(~F.col("in_test"))
    means = train.agg(*[F.avg(c).alias(c) for c in L.CLASSIFIER_FEATURES]).first()
    test = prep.clf.where(F.col("in_test")).select(*L.CLASSIFIER_FEATURES, "demand_ts", "area", "category", "status")
    test = row_positions(test, ["demand_ts", "area", "category", "status", *L.CLASSIFIER_FEATURES], "row_id")
    items = linear_contributions(model, means)
    return test.select("row_id", F.explode(items).alias("c")).select("row_id", "c.feature", "c.value", "c.contribution")


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_attribution_of(Prepared(spark, data_dir))


def explained(rows: DataFrame, model: PipelineModel, trees: list[Tree]) -> DataFrame:
    """Per row of ``rows`` (with ``row_id``) and feature: its contribution to the log-odds of a bottleneck.

    A boosted classifier's log-odds are twice the sum of its trees, so contributions and ``base`` are doubled too.
    """
    base = 2 * math.fsum(tree.expected for tree in trees)
    scored = attribute(model.transform(rows), trees, L.CLASSIFIER_FEATURES)
    items = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), (2 * F.col("contributions")[i]).alias("contribution"))
        for i, f in enumerate(L.CLASSIFIER_FEATURES)
    ])
    log_odds = 2 * vector_to_array("rawPrediction")[1]
    return scored.select("row_id", F.explode(items).alias("c"), F.lit(base).alias("base"), log_odds.alias("log_odds")).select("row_id", "c.*", "base", "log_odds")


def tree_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each feature pushed each test ticket towards or away from a bottleneck, in the shipped classifier."""
    prep = Prepared(spark, data_dir)
    path = f"{model_root(spark, data_dir, out_dir)}/{BOTTLENECK_MODEL}"
    if tables.latest_version(spark, path, marker="dictionaries/_SUCCESS") is None:
        save_model(train_bottleneck(prep), prep.dicts, path)
    version = tables.latest_version(spark, path, marker="dictionaries/_SUCCESS")
    order = ["demand_ts", "area", "category", "status", *L.CLASSIFIER_FEATURES]
    test = row_positions(prep.clf.where("in_test").select(*order), order, "row_id")
    return explained(test, PipelineModel.load(f"{version}/model"), saved_trees(spark, f"{version}/model"))


def counted_tickets(bottleneck: DataFrame) -> DataFrame:
    """Bottleneck rows counted (``tickets``) by day of opening, place, outcome and side of the split.

    The classifier's features depend on nothing else.  So there are as many rows as days and places allow, however many tickets.
    """
    day = F.date_trunc("day", "demand_ts").alias("demand_ts")
    return split_rows(bottleneck, SPLIT_COLS_BOTTLENECK).groupBy(day, "area", "category", "bottleneck", "in_test").agg(
        F.count(F.lit(1)).alias("tickets")
    )


def mean_contributions(bottleneck: DataFrame) -> DataFrame:
    """``(feature, mean_abs)``: the mean absolute contribution of each feature over all test rows, those of ``linear_attribution``."""
    counted = counted_tickets(bottleneck).checkpoint()
    dicts = L.fit_dictionaries([(counted, "area", "bottleneck_area"), (counted, "category", "bottleneck_category")])
    rows = L.feature_rows(counted, _dict(dicts, "bottleneck_area"), _dict(dicts, "bottleneck_category")).checkpoint()
    train = rows.where(~F.col("in_test"))
    tickets = F.sum("tickets")
    seen = train.agg(tickets.alias("tickets"), *[(F.sum(F.col(c) * F.col("tickets")) / tickets).alias(c) for c in L.CLASSIFIER_FEATURES]).first()
    model = L.fit(L.classifier("logistic_regression", n_rows=seen["tickets"]), train, L.CLASSIFIER_FEATURES, "bottleneck", weight="tickets")
    items = rows.where("in_test").select("tickets", F.explode(linear_contributions(model, seen)).alias("c"))
    return items.groupBy("c.feature").agg((F.sum(F.abs("c.contribution") * F.col("tickets")) / tickets).alias("mean_abs"))


def importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per feature, ranked (8 rows)."""
    means = mean_contributions(C.bottleneck_rows(C.read_raw(spark, data_dir)))
    # One row per feature: eight rows.
    return means.select("feature", "mean_abs", F.row_number().over(Window.orderBy(F.desc("mean_abs"), F.asc("feature"))).cast("int").alias("rank"))


def permuted(test: DataFrame, features: Sequence[str], label: str, seed: int) -> DataFrame:
    """``test`` (with ``pos`` from 1) once as it is and once for each of ``features`` with that one randomly permuted among its
    rows; ``permuted`` names it (null: none).  All features are shuffled in one sort."""
    values = F.array(*[
        F.struct(F.lit(i).alias("_i"), F.xxhash64(F.lit(seed), F.lit(f), "pos").alias("_r"), F.col(f).alias("_val")) for i, f in enumerate(features)
    ])
    placed = row_positions(test.select(F.explode(values).alias("v")).select("v.*"), ["_i", "_r"], "_at")
    # Each feature has a value for each row, so the places of the next one start where these end.
    moved = placed.select(((F.col("_at") - 1) % F.lit(max(1, test.count())) + 1).alias("pos"), "_i", "_val")
    drawn = moved.groupBy("pos").agg(*[F.max(F.when(F.col("_i") == i, F.col("_val"))).alias(f"_{f}") for i, f in enumerate(features)])
    versions = F.array(*[
        F.struct(F.lit(name).cast("string").alias("permuted"), *[F.col(f"_{f}" if f == name else f).alias(f) for f in features])
        for name in (None, *features)
    ])
    return test.join(drawn, "pos").select(label, F.explode(versions).alias("v")).select(label, "v.*")


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = L.SEED) -> DataFrame:
    """Loss of quality of each shipped model when one feature is shuffled across test rows."""
    prep = Prepared(spark, data_dir)
    clf, reg, _ = shipped_models(prep)
    out = []
    for name, model, frame, feats, metric in (
        (BOTTLENECK_MODEL, clf, prep.clf, L.CLASSIFIER_FEATURES, "accuracy"),
        (RESOLUTION_MODEL, reg, prep.reg, L.REGRESSOR_FEATURES, "mae"),
    ):
        label = "bottleneck" if metric == "accuracy" else "days"
        test = frame.where(F.col("in_test")).select(label, *feats, "demand_ts", "area", "category")
        test = row_positions(test, ["demand_ts", "area", "category", *feats], "pos").persist(StorageLevel.MEMORY_AND_DISK)
        right = (F.col(label) == F.col("prediction")).cast("double") if metric == "accuracy" else F.abs(F.col(label) - F.col("prediction"))
        scored = model.transform(permuted(test, feats, label, seed)).groupBy("permuted").agg(F.avg(right).alias("quality"))
        quality = {row["permuted"]: row["quality"] for row in scored.collect()}
        base = quality[None]
        for f in feats:
            imp = base - quality[f] if metric == "accuracy" else quality[f] - base
            out.append((name, f, base, quality[f], imp))
        test.unpersist()
    return spark.createDataFrame(out, "model string, feature string, baseline double, permuted double, importance double")
