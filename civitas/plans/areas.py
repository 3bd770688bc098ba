"""Neighbourhood profiles: correlation and clustering of areas by volume and backlog rate.

All jobs start from the area profile (areas with more than 500 dashboard tickets); the
clustering input is its volume and backlog rate standardised to zero mean and unit
population standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions import dates as D
from civitas.operators import clustering as K
from civitas.operators import relational as R
from civitas.operators import stats as S
from civitas.operators.density import density_groups
from civitas.operators.learning import fit_dictionaries
from civitas.operators.merging import merged_groups
from civitas.operators.mixture import free_mixture
from civitas.plans import cleaning as C
from civitas.plans import figures as G

AREA_METRICS = ("volume", "backlog", "resolved", "backlog_pct", "resolved_pct")
TICKET_FEATURES = ("month", "day_of_month", "weekday_num", "quarter", "iso_week", "rainy", "area_code", "category_code", "bottleneck")

# The correlation view counts April to July as the rainy season.
CORRELATION_RAINY_MONTHS = (4, 5, 6, 7)

DBSCAN_EPS = 0.4
DBSCAN_MIN_POINTS = 4


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area profile, materialised once: one row per area, read by many small jobs."""
    return G.area_profile_of_counts(C.dashboard_counts(spark, data_dir)).checkpoint()


def standardised_of(profile: DataFrame) -> DataFrame:
    z = S.standardise(profile.select("area", "volume", "backlog_pct"), ["volume", "backlog_pct"])
    return z.select("area", "volume", "backlog_pct", F.col("z_volume"), F.col("z_backlog_pct").alias("z_rate"))


def ticket_features_of(dashboard: DataFrame) -> DataFrame:
    """Ticket-level calendar, place and outcome features; place codes are positions among the
    sorted distinct values."""
    cal = D.calendar_columns("demand_ts", CORRELATION_RAINY_MONTHS)
    rows = dashboard.select(
        "demand_ts", "area", "category", "bottleneck",
        *[cal[k].alias(k) for k in ("month", "day_of_month", "weekday_num", "quarter", "iso_week", "rainy")],
    ).checkpoint()
    codes = fit_dictionaries([(rows, "area", "area"), (rows, "category", "category")])
    areas = codes.where(F.col("dictionary") == "area").select(F.col("value").alias("area"), F.col("code").alias("area_code"))
    cats = codes.where(F.col("dictionary") == "category").select(F.col("value").alias("category"), F.col("code").alias("category_code"))
    return rows.join(areas, "area", "left").join(cats, "category", "left")


# ---------------------------------------------------------------------------- jobs


def standardise_area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardised_of(_profile(spark, data_dir)).checkpoint()


def spearman_area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.spearman(_profile(spark, data_dir), AREA_METRICS)


def spearman_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.spearman(ticket_features_of(C.dashboard_table(spark, data_dir)), TICKET_FEATURES)


def positional_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area profile (by area) next to the ticket features (by opening time), row by row."""
    dash = C.dashboard_table(spark, data_dir)
    profile = G.area_profile_of(dash).withColumnRenamed("area", "profile_area")
    tickets = ticket_features_of(dash).select("demand_ts", "area", "category", *TICKET_FEATURES)
    return R.zip_rows(profile, tickets, ["profile_area"], ["demand_ts", "area", "category", *TICKET_FEATURES])


def global_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix over area metrics and ticket features placed side by side by row
    position; each pair uses the rows where both are present."""
    tickets = ticket_features_of(C.dashboard_table(spark, data_dir)).checkpoint()
    return paired_correlations(_profile(spark, data_dir), tickets, TICKET_FEATURES).drop("pairs")


def paired_correlations(profile: DataFrame, tickets: DataFrame, features: tuple[str, ...] = TICKET_FEATURES[:-1]) -> DataFrame:
    """``(x, y, pairs, rho)`` over area metrics (by area) and ticket features (by opening time, area, category) side by side.

    Pairs of ticket features use all tickets. Those with an area metric end with the last area, so only that many
    first tickets get a position.
    """
    order = ["demand_ts", "area", "category"]
    # Tickets that are opened at once in one place for one thing may differ in their outcome.
    order += [f for f in features if f == "bottleneck"]
    beside = tickets.orderBy(*order).limit(profile.count()).select(*dict.fromkeys([*order, *features]))
    rows = R.zip_rows(profile.select(F.col("area").alias("profile_area"), *AREA_METRICS), beside, ["profile_area"], order)
    with_areas = S.spearman_counted(rows, [*AREA_METRICS, *features]).where(F.col("x").isin(*AREA_METRICS) | F.col("y").isin(*AREA_METRICS))
    return with_areas.unionByName(S.spearman_counted(tickets, features))


def global_correlation_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix of area metrics and ticket features by row position, with the rows that each pair had."""
    tickets = ticket_features_of(C.dashboard_table(spark, data_dir)).checkpoint()
    return paired_correlations(_profile(spark, data_dir), tickets)


def kmeans_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_of(standardise_area_metrics(spark, data_dir))


def kmeans_of(points: DataFrame) -> DataFrame:
    assigned = K.kmeans(points, "area", ["z_volume", "z_rate"], k=4, seeds=range(42, 52))
    return assigned.select("area", "volume", "backlog_pct", "cluster", K.label("Grupo ", "cluster").alias("label"))


def bisecting_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return bisecting_of(standardise_area_metrics(spark, data_dir))


def bisecting_of(points: DataFrame) -> DataFrame:
    assigned = K.bisecting(points, "area", ["z_volume", "z_rate"], k=4)
    return assigned.select("area", "cluster", K.label("Camada ", "cluster").alias("label"))


def ward_area_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Areas in ``k`` layers, merged from single areas up, numbered by their mean volume."""
    points = standardise_area_metrics(spark, data_dir)
    groups = merged_groups(points, "area", ["z_volume", "z_rate"], k).withColumnRenamed("cluster", "_name").checkpoint()
    means = groups.join(points, "area").groupBy("_name").agg(F.avg("z_volume").alias("_mean"))
    # At most k rows.
    numbered = means.select("_name", (F.row_number().over(Window.orderBy("_mean", "_name")) - 1).alias("cluster"))
    return groups.join(numbered, "_name").select("area", "cluster", K.label("Camada ", "cluster").alias("label"))


def eps_neighbour_pairs(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS) -> DataFrame:
    points = standardise_area_metrics(spark, data_dir)
    return K.eps_pairs(points, "area", ["z_volume", "z_rate"], eps).select(
        F.col("a").alias("area_a"), F.col("b").alias("area_b"), "distance"
    )


def dbscan_area_clusters(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS, min_pts: int = DBSCAN_MIN_POINTS) -> DataFrame:
    points = standardise_area_metrics(spark, data_dir)
    out = K.dbscan(points, "area", ["z_volume", "z_rate"], eps, min_pts)
    return out.select("area", "is_core", "cluster", K.label("Zona ", "cluster", K.OUTLIER_LABEL).alias("label"))


def density_outliers(spark: SparkSession, data_dir: str, min_cluster_size: int = 3, min_samples: int = 2) -> DataFrame:
    """Areas in dense groups of at least ``min_cluster_size`` on mutual reachability distance,
    others marked as outliers; groups are numbered by their smallest area."""
    points = standardise_area_metrics(spark, data_dir)
    out = K.mutual_reachability_clusters(points, "area", ["z_volume", "z_rate"], min_samples, min_cluster_size)
    numbered = out.join(
        out.where(F.col("cluster").isNotNull()).select("cluster").distinct().transform(
            lambda d: R.row_positions(d, ["cluster"], "_n")
        ),
        "cluster",
        "left",
    )
    return numbered.select(
        "area",
        "core_distance",
        (F.col("_n") - 1).cast("int").alias("group"),
        K.label("Zona de Densidade ", F.col("_n") - 1, K.OUTLIER_LABEL).alias("label"),
    )


def stable_density_groups(spark: SparkSession, data_dir: str, smallest: int = 3, neighbours: int = 2) -> DataFrame:
    """Areas in the groups that last longest as the density rises, named by their smallest area; all others are outliers."""
    groups = density_groups(standardise_area_metrics(spark, data_dir), "area", ["z_volume", "z_rate"], neighbours, smallest)
    return groups.select("area", "cluster", K.label("Zona de Densidade ", "cluster", K.OUTLIER_LABEL).alias("label"))


def gaussian_mixture_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    points = standardise_area_metrics(spark, data_dir)
    out = K.gaussian_mixture(points, "area", ["z_volume", "z_rate"], k=6, seeds=(42, 43, 44))
    return out.select("area", "component", "probability", K.label("Componente Gaussiano ", "component").alias("label"))


def free_mixture_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas by the most probable component of a mixture that finds their number, largest component first."""
    found = free_mixture(standardise_area_metrics(spark, data_dir), "area", ["z_volume", "z_rate"]).checkpoint()
    sizes = found.groupBy("component").agg(F.count("*").alias("areas"), F.min("area").alias("_first"))
    # At most six rows.
    numbered = sizes.select("component", "areas", (F.row_number().over(Window.orderBy(F.desc("areas"), "_first")) - 1).alias("_number"))
    return found.join(numbered, "component").select(
        "area", F.col("_number").alias("component"), "probability", "weight", "areas", K.label("Componente Gaussiano ", "_number").alias("label")
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = kmeans_area_clusters(spark, data_dir)
    prof = K.cluster_profile(assigned, "cluster", ["volume", "backlog_pct"])
    return prof.select(
        "cluster", "areas",
        F.col("mean_volume").alias("mean_volume"), F.col("min_volume"), F.col("max_volume"),
        F.col("mean_backlog_pct").alias("mean_rate"), F.col("min_backlog_pct").alias("min_rate"),
        F.col("max_backlog_pct").alias("max_rate"),
        F.col("global_volume"), F.col("global_backlog_pct").alias("global_rate"),
    )


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    points = standardise_area_metrics(spark, data_dir)
    a = kmeans_of(points).withColumnRenamed("cluster", "kmeans_cluster")
    b = bisecting_of(points).withColumnRenamed("cluster", "bisecting_cluster")
    return K.agreement(a, b, "area", "kmeans_cluster", "bisecting_cluster")


def _spearman_sql(source: str, cols: tuple[str, ...]) -> str:
    """Long-form Spearman matrix in DuckDB: average ranks from window counts, then ``corr``."""
    ranks = ", ".join(
        f"(count(*) OVER (ORDER BY {c} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        f" - (count(*) OVER (PARTITION BY {c}) - 1) / 2.0) AS r_{c}"
        for c in cols
    )
    keep = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    pairs = " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, 1.0::DOUBLE AS rho"
        if x == y
        else f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN var_pop(r_{x}) > 0 AND var_pop(r_{y}) > 0 THEN corr(r_{x}, r_{y}) END AS rho FROM r"
        for x in cols
        for y in cols
    )
    return f"WITH r AS (SELECT {ranks} FROM ({source}) s WHERE {keep}) {pairs}"


# Spearman matrix of the area profile's volume, backlog and rates.
SPEARMAN_AREA_METRICS_SQL = _spearman_sql(G.AREA_PROFILE_SQL, AREA_METRICS)

# Volume and backlog rate of each profiled area as z-scores (population standard deviation;
# a constant column gives 0).
STANDARDISE_AREA_METRICS_SQL = f"""
SELECT area, volume, backlog_pct,
       CASE WHEN stddev_pop(volume) OVER () > 0 THEN (volume - avg(volume) OVER ()) / stddev_pop(volume) OVER () ELSE 0.0 END AS z_volume,
       CASE WHEN stddev_pop(backlog_pct) OVER () > 0 THEN (backlog_pct - avg(backlog_pct) OVER ()) / stddev_pop(backlog_pct) OVER () ELSE 0.0 END AS z_rate
FROM ({G.AREA_PROFILE_SQL}) p
"""
