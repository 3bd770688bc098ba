"""Features, splits, models and quality reports with ``pyspark.ml``.

Place names become integer codes through label dictionaries (position in sorted order), used
as plain numbers so trees split on them like any other feature.  The train/test side of a
row is a hash of its own values, so it does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor, Regressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import dates as D
from civitas.operators.relational import exclusive_running_sum, row_positions
from civitas.session import run_id, work_path

SEED = 42
TEST_FRACTION = 0.2
HASH_BUCKETS = 1_000_000

# Calendar and place features of the bottleneck classifier, in model order.
CLASSIFIER_FEATURES = ("month", "day_of_month", "weekday_num", "quarter", "iso_week", "rainy", "area_code", "category_code")
# The days-to-resolve regressor adds the year.
REGRESSOR_FEATURES = ("year", *CLASSIFIER_FEATURES)

# Trees may grow as deep as the library allows ("deep" trees).
DEEP = 30


# ---------------------------------------------------------------------------- dictionaries


def fit_dictionary(df: DataFrame, col: str, name: str) -> DataFrame:
    """``(dictionary, value, code)``: every distinct non-null value and its position 0..n-1
    in ascending code-point order."""
    return fit_dictionaries([(df, col, name)])


def fit_dictionaries(sources: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Several dictionaries ``(dictionary, value, code)`` fitted in one pass.

    The distinct non-null values of every ``(table, column, dictionary name)`` are stacked and
    placed by one running count in ``(dictionary, value)`` order; each dictionary's codes then
    start at 0 by subtracting the count before its first value.
    """
    stacked = None
    for df in {id(df): df for df, _, _ in sources}.values():
        # Each table is read once for all its columns.
        values = [F.struct(F.lit(name).alias("dictionary"), F.col(col).alias("value")) for table, col, name in sources if table is df]
        part = df.select(F.explode(F.array(*values)).alias("v")).select("v.*").where(F.col("value").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    placed = exclusive_running_sum(stacked.distinct(), ["dictionary", "value"], F.lit(1), "_before")
    # One row per dictionary.
    starts = placed.groupBy("dictionary").agg(F.min("_before").alias("_start"))
    return placed.join(F.broadcast(starts), "dictionary").select(
        "dictionary", "value", (F.col("_before") - F.col("_start")).cast("int").alias("code")
    )


def encode(df: DataFrame, dictionary: DataFrame, col: str, code_col: str) -> DataFrame:
    """Attach the code of ``col`` (null when the value is not in the dictionary)."""
    codes = dictionary.select(F.col("value").alias(col), F.col("code").alias(code_col))
    return df.join(codes, col, "left")


# ---------------------------------------------------------------------------- split


def test_flag(cols: Sequence[str], seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """True for test rows: a hash of the row's own values and the seed, so equal rows fall on
    the same side and any partitioning gives the same split."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(HASH_BUCKETS))
    return bucket < F.lit(int(round(test_fraction * HASH_BUCKETS)))


def sample_rows(df: DataFrame, n: int, seed: int = SEED, cols: Sequence[str] | None = None) -> DataFrame:
    """``min(n, rows)`` rows chosen by the smallest seeded hash of their values, with
    ``sample_pos`` 1..; repeatable regardless of partitioning (a top-n, no global sort)."""
    cols = list(cols or df.columns)
    key = F.xxhash64(F.lit(seed), F.lit("sample"), *[F.col(c) for c in cols])
    picked = df.withColumn("_key", key).orderBy("_key", *cols).limit(n)
    # At most n rows remain, so one ordered window is cheap.
    from pyspark.sql.window import Window

    return picked.select(
        F.row_number().over(Window.orderBy("_key", *cols)).cast("int").alias("sample_pos"), *cols
    )


# ---------------------------------------------------------------------------- features


def with_calendar(df: DataFrame, ts: str = "demand_ts", rainy_months=D.RAINY_MONTHS) -> DataFrame:
    cal = D.calendar_columns(ts, rainy_months)
    return df.withColumns({k: cal[k] for k in ("year", "day_of_month", "quarter", "iso_week", "rainy")}).withColumns(
        {"month": cal["month"], "weekday_num": cal["weekday_num"]}
    )


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def feature_rows(
    df: DataFrame,
    area_dict: DataFrame,
    category_dict: DataFrame,
    ts: str = "demand_ts",
) -> DataFrame:
    """Rows with calendar features and place codes as doubles (no categorical metadata)."""
    out = with_calendar(df, ts)
    out = encode(out, area_dict, "area", "area_code")
    out = encode(out, category_dict, "category", "category_code")
    return out.withColumns({c: F.col(c).cast("double") for c in REGRESSOR_FEATURES})


# ---------------------------------------------------------------------------- models


# How trees are grown, not what they learn: node ids kept beside the rows instead of
# shipping the trees to every task, checkpointed every 10 levels or rounds so a lost
# executor replays little.  The per-task node-statistics budget stays at Spark's 256 MB,
# which holds about ten thousand nodes of these features and bins per pass and stays
# safe with many concurrent tasks per executor.
TREE_RUN = {"maxMemoryInMB": 256, "cacheNodeIds": True, "checkpointInterval": 10}

# Rounds of boosting grow one small tree at a time; finding a row's node again costs less than keeping it.
BOOSTED_RUN = TREE_RUN | {"cacheNodeIds": False}

# Each partition sends the statistics of every node, so rows for training lie in few partitions: one per core, more only to stay under this size.
PARTITION_ROWS = 2_000_000

# Equal rows are counted if at most this share of the rows remains.
WORTH_COUNTING = 0.8

# A forest of regression trees grows as several smaller ones side by side, each from at least this many rows for each of them.
FOREST_ROWS = 50_000

# Their partitions are larger than those of a single forest: the cores are busy with other trees, and fewer statistics are sent.
FOREST_PARTITION_ROWS = 1_000_000


def classifier(kind: str, seed: int = SEED, n_rows: int | None = None, **overrides):
    """The classifier families compared for the bottleneck task."""
    if kind == "boosted_trees":
        est = GBTClassifier(maxIter=100, maxDepth=6, stepSize=0.3, maxBins=128, seed=seed, **BOOSTED_RUN)
    elif kind == "random_forest":
        est = RandomForestClassifier(numTrees=100, maxDepth=DEEP, featureSubsetStrategy="sqrt", maxBins=128,
                                     seed=seed, **TREE_RUN)
    elif kind == "decision_tree":
        est = DecisionTreeClassifier(maxDepth=DEEP, maxBins=128, seed=seed, **TREE_RUN)
    elif kind == "logistic_regression":
        # An L2 penalty of strength 1 on the summed loss, expressed per row as Spark scales it.
        reg = 1.0 / n_rows if n_rows else 0.0
        est = LogisticRegression(maxIter=500, regParam=reg, elasticNetParam=0.0, standardization=False)
    else:
        raise ValueError(f"unknown classifier {kind}")
    return est.setParams(**overrides) if overrides else est


def regressor(kind: str, seed: int = SEED, **overrides):
    """The regressor families compared for days to resolution."""
    if kind == "random_forest":
        # Nodes of fewer than about 15 rows are not split: children keep at least 8 rows.
        est = RandomForestRegressor(numTrees=150, maxDepth=15, minInstancesPerNode=8, featureSubsetStrategy="all",
                                    maxBins=128, seed=seed, **TREE_RUN)
    elif kind == "decision_tree":
        est = DecisionTreeRegressor(maxDepth=DEEP, maxBins=128, seed=seed, **TREE_RUN)
    elif kind == "linear_regression":
        est = LinearRegression(regParam=0.0)
    elif kind == "boosted_trees":
        est = GBTRegressor(maxIter=150, maxDepth=15, stepSize=0.3, maxBins=128, seed=seed, **BOOSTED_RUN)
    else:
        raise ValueError(f"unknown regressor {kind}")
    return est.setParams(**overrides) if overrides else est


def side_by_side(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """The results of ``jobs``, run at the same time: each one's tasks use the cores that others leave idle between their steps."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def fit(estimator, train: DataFrame, features: Sequence[str], label: str, weight: str | None = None) -> PipelineModel:
    """The fitted model.  ``weight``: a column with the number of tickets that each row stands for; not for forests.

    Tickets of the same kind and day look alike to a model.  Where many do, equal rows are learned as one with their number
    as weight, which gives the same model in less time; forests draw single rows and get them all.  Labels of equal features
    spread around their mean alike, however the rows are split, so regressors learn one row with the mean label for them.
    """
    est = estimator.setFeaturesCol("features").setLabelCol(label)
    if weight is not None and isinstance(est, (RandomForestClassifier, RandomForestRegressor)):
        raise ValueError("forests draw single rows, so they can't learn from counted ones")
    size = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    if isinstance(est, RandomForestRegressor) and (forests := min(cores, size // FOREST_ROWS, est.getNumTrees())) > 1:
        return fit_forests(est, train, features, label, forests, -(-size // FOREST_PARTITION_ROWS))
    parts = cores * max(1, -(-size // (cores * PARTITION_ROWS)))
    rows = train.select(*features, label).repartition(parts)
    if not isinstance(est, (RandomForestClassifier, RandomForestRegressor)):
        stands_for = F.lit(1) if weight is None else F.col(weight)
        tickets = F.sum(stands_for).cast("double").alias("weight")
        if isinstance(est, Regressor):
            counted = train.groupBy(*features).agg((F.sum(F.col(label) * stands_for) / F.sum(stands_for)).alias(label), tickets)
        else:
            counted = train.groupBy(*features, label).agg(tickets)
        counted = counted.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        if weight is not None or counted.count() <= WORTH_COUNTING * size:
            rows, est = counted, est.setWeightCol("weight")
        else:
            counted.unpersist()
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return without_summary(train.sparkSession, Pipeline(stages=[assembler(features), est]).fit(rows))
    finally:
        rows.unpersist()


def fit_forests(est: RandomForestRegressor, train: DataFrame, features: Sequence[str], label: str, forests: int, parts: int) -> PipelineModel:
    """The trees of ``est`` grown as ``forests`` smaller forests at the same time; a prediction is the mean over all trees."""
    assemble = assembler(features)
    # Neighbouring rows fall into the same nodes, whose statistics then stay close at hand.
    rows = assemble.transform(train.repartition(parts).sortWithinPartitions(*reversed(features))).select("features", label)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    total = est.getNumTrees()
    trees = [total // forests + (i < total % forests) for i in range(forests)]
    # Each partition draws with the seed plus its number, so the seeds lie far apart.
    parted = [
        est.copy().setNumTrees(n).setSeed(est.getSeed() + 1_000_003 * i).setPredictionCol(f"_forest_{i}").setCacheNodeIds(False)
        for i, n in enumerate(trees)
    ]
    try:
        rows.count()
        models = side_by_side(train.sparkSession, [lambda one=one: one.fit(rows) for one in parted])
    finally:
        rows.unpersist()
    names = [one.getPredictionCol() for one in parted]
    mean = " + ".join(f"{n} * {name}" for n, name in zip(trees, names, strict=True))
    joined = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), ({mean}) / {total} AS {est.getPredictionCol()} FROM __THIS__")
    return PipelineModel([assemble, *models, joined])


def without_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """``model`` as it is when loaded, if it keeps a summary of its training.

    The summary holds the session, which can't be sent to tasks once a table was observed in it; so the model couldn't score.
    """
    if not getattr(model.stages[-1], "hasSummary", False):
        return model
    path = f"{work_path(spark, 'fitted')}/{run_id()}"
    model.write().save(path)
    return PipelineModel.load(path)


# ---------------------------------------------------------------------------- reports


def classification_report(scored: DataFrame, label: str, prediction: str = "prediction", split: str | None = None) -> list[dict]:
    """Per-class precision, recall, f1 and support, their macro and weighted averages and the
    accuracy, from one confusion-count aggregation (0 where a ratio is undefined)."""
    counts = {
        (int(r[label]), int(r[prediction])): r["n"]
        for r in scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    classes = sorted({k[0] for k in counts} | {k[1] for k in counts} | {0, 1})
    total = sum(counts.values())
    correct = sum(n for (y, p), n in counts.items() if y == p)
    accuracy = correct / total if total else 0.0
    rows, per = [], []
    for c in classes:
        tp = counts.get((c, c), 0)
        predicted = sum(n for (y, p), n in counts.items() if p == c)
        support = sum(n for (y, p), n in counts.items() if y == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per.append((precision, recall, f1, support))
        rows.append({"split": split, "class": str(c), "precision": precision, "recall": recall, "f1": f1,
                     "support": support, "accuracy": accuracy})
    n_cls = len(per)
    macro = [sum(v[i] for v in per) / n_cls for i in range(3)]
    weighted = [sum(v[i] * v[3] for v in per) / total if total else 0.0 for i in range(3)]
    rows.append({"split": split, "class": "macro avg", "precision": macro[0], "recall": macro[1], "f1": macro[2],
                 "support": total, "accuracy": accuracy})
    rows.append({"split": split, "class": "weighted avg", "precision": weighted[0], "recall": weighted[1],
                 "f1": weighted[2], "support": total, "accuracy": accuracy})
    return rows


def regression_report(scored: DataFrame, label: str, prediction: str = "prediction") -> dict:
    """Rows, mean absolute error and R² (against the split's own mean) in one aggregation."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    r = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.count(F.lit(1)) * F.var_pop(y)).alias("sst"),
    ).first()
    r2 = (1.0 - r["sse"] / r["sst"]) if r["sst"] else None
    return {"rows": r["rows"], "mae": r["mae"], "r2": r2}
