"""The descriptive figures: each is a small aggregate over the cleaned or dashboard table.

Builders take the cleaned (``cleaning.clean``) or dashboard (``cleaning.enriched``) table and
return a small DataFrame; job functions of ``(spark, data_dir)`` derive those tables from the
raw tickets of a data folder.  Top-k lists break ties by value ascending.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions import dates as D
from civitas.functions import text as X
from civitas.operators import relational as R
from civitas.operators import stats as S
from civitas.plans import cleaning as C

# Period of the monthly volume chart; the upper bound is midnight of 31 December.
MONTHLY_FROM = datetime(2020, 1, 1)
MONTHLY_TO = datetime(2025, 12, 31)

# A group of reports, not of maintenance work: its times are not resolution times.
REPORTS_CATEGORY = "DENUNCIAS"

# Areas below this volume are too small for rates to mean much.
MIN_AREA_VOLUME = 500


def _wall_clock(moment: datetime) -> Column:
    """``moment`` as a timestamp of the session, whatever the time zone of the machine."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp")


def _in_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    if years is None:
        return df
    return df.where(F.year("demand_ts").isin(list(years)))


# ---------------------------------------------------------------------------- builders


def monthly_volume_of(cleaned: DataFrame, lo: datetime = MONTHLY_FROM, hi: datetime = MONTHLY_TO, drop_last: bool = True) -> DataFrame:
    counts = (
        cleaned.where(F.col("demand_ts").between(_wall_clock(lo), _wall_clock(hi)))
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    return R.drop_latest(counts, "year_month") if drop_last else counts


def seasonality_of(cleaned: DataFrame, years: Sequence[int] | None = None, k: int = 5) -> DataFrame:
    rows = R.keep_top(_in_years(cleaned, years), "category", k)
    return rows.groupBy("month", "category").agg(F.count(F.lit(1)).alias("tickets"))


def weekday_month_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(
        "weekday_name", (D.weekday_num("demand_ts") + 1).alias("weekday_order"), "month"
    ).agg(F.count(F.lit(1)).alias("tickets"))


def status_share_top_areas_of(cleaned: DataFrame, k: int = 5) -> DataFrame:
    rows = R.keep_top(cleaned, "area", k).where(F.col("status").isNotNull())
    counts = rows.groupBy("area", "status").agg(F.count(F.lit(1)).alias("tickets"))
    return R.share_within(counts, ["area"], "tickets", "percent")


def status_balance_of(cleaned: DataFrame) -> DataFrame:
    return R.share_within(R.value_counts(cleaned, "status"), [], "tickets").select("status", "tickets", "percent")


def top_services_in_top_category_of(cleaned: DataFrame, k: int = 10) -> DataFrame:
    top = R.top_list(cleaned, "category", 1)
    if not top:
        return cleaned.sparkSession.createDataFrame([], "category string, rank int, service string, tickets bigint")
    ranked = R.top_values(cleaned.where(F.col("category") == top[0]), "service", k)
    return ranked.select(F.lit(top[0]).alias("category"), "rank", "service", "tickets")


def area_category_matrix_of(cleaned: DataFrame, k_areas: int = 10, k_categories: int = 10) -> DataFrame:
    areas = R.top_list(cleaned, "area", k_areas)
    categories = R.top_list(cleaned, "category", k_categories)
    return R.grid_counts(cleaned, "area", "category", areas, categories)


def backlog_queue_of(cleaned: DataFrame, years: Sequence[int] | None = None, category: str | None = None, k: int = 10) -> DataFrame:
    """Areas with most waiting tickets in the five most frequent categories, or in ``category`` if given."""
    rows = _in_years(cleaned, years)
    rows = R.keep_top(rows, "category", 5) if category is None else rows.where(F.col("category") == category)
    waiting = rows.where(X.is_backlog("status"))
    return R.top_values(waiting, "area", k, name="backlog_tickets")


def backlog_rate_focus_of(cleaned: DataFrame, years: Sequence[int] | None = None, areas: Sequence[str] | None = None) -> DataFrame:
    scoped = R.keep_top(_in_years(cleaned, years), "category", 5)
    if areas is None:
        focus = backlog_queue_of(cleaned, years, None, 5).select("area")
    else:
        focus = cleaned.sparkSession.createDataFrame([(a,) for a in areas], "area string")
    # The focus list holds at most five areas, or the few the user chose.
    rows = scoped.join(F.broadcast(focus), "area", "left_semi")
    counts = R.backlog_counts(rows, ["area", "category"])
    return counts.select("area", "category", "total", "backlog", R.pct("backlog", "total").alias("rate_pct"))


def slowest_categories_of(cleaned: DataFrame, k: int = 10) -> DataFrame:
    resolved = cleaned.where(
        (F.col("status") == X.RESOLVED_STATUS) & F.col("last_status_ts").isNotNull()
    ).withColumn("days", D.whole_days("last_status_ts", "demand_ts"))
    means = resolved.where((F.col("days") >= 0) & F.col("category").isNotNull()).groupBy("category").agg(
        F.bround(F.avg("days"), 0).alias("mean_days")
    )
    # The group of reports is written with and without its accent, and in broken encoding.
    means = means.where(X.strip_accents(X.repair_mojibake("category")) != REPORTS_CATEGORY)
    top = means.orderBy(F.desc("mean_days"), F.asc("category")).limit(k)
    return top.select(
        F.row_number().over(_rank_window("mean_days", "category")).cast("int").alias("rank"), "category", "mean_days"
    )


def _rank_window(metric: str, key: str):
    return Window.orderBy(F.desc(metric), F.asc(key))


def area_profile_of(dashboard: DataFrame, min_volume: int = MIN_AREA_VOLUME) -> DataFrame:
    return area_profile_of_counts(dashboard.groupBy("area", "status").agg(F.count(F.lit(1)).alias("tickets")), min_volume)


def area_profile_of_counts(tickets: DataFrame, min_volume: int = MIN_AREA_VOLUME) -> DataFrame:
    """The area profile from ``(area, status, tickets)``."""
    counts = tickets.groupBy("area").agg(
        F.sum("tickets").alias("volume"), F.sum(F.when(X.is_backlog("status"), F.col("tickets")).otherwise(0)).alias("backlog")
    )
    return counts.where(F.col("volume") > min_volume).select(
        "area",
        "volume",
        "backlog",
        (F.col("volume") - F.col("backlog")).alias("resolved"),
        R.pct("backlog", "volume").alias("backlog_pct"),
        R.pct(F.col("volume") - F.col("backlog"), "volume").alias("resolved_pct"),
    )


def bi_series_of(
    dashboard: DataFrame,
    years: Sequence[int],
    areas: Sequence[str],
    categories: Sequence[str] = (),
    mode: str = "manual",
) -> DataFrame:
    if mode not in ("manual", "all", "except"):
        raise ValueError("mode must be 'manual', 'all' or 'except'")
    if not 0 < len(areas) <= 5:
        raise ValueError("choose between 1 and 5 areas")
    rows = dashboard.where(F.col("year").isin(list(years)) & F.col("area").isin(list(areas)))
    if mode == "manual":
        rows = rows.where(F.col("category").isin(list(categories))) if categories else rows.where(F.lit(False))
    elif mode == "except" and categories:
        rows = rows.where(~F.coalesce(F.col("category").isin(list(categories)), F.lit(False)))
    counts = R.backlog_counts(rows, ["month", "area"]).withColumnRenamed("backlog", "pending")
    return counts.select(
        "month",
        "area",
        "total",
        "pending",
        "resolved",
        R.pct("pending", "total").alias("pending_pct"),
        R.pct("resolved", "total").alias("resolved_pct"),
        (F.col("pending") / F.when(F.col("resolved") == 0, F.lit(1)).otherwise(F.col("resolved"))).cast("double").alias("iso"),
    )


def area_backlog_vs_others_of(cleaned: DataFrame, category: str, areas: Sequence[str]) -> DataFrame:
    rows = cleaned.where(F.col("category") == category).withColumn(
        "group", F.when(F.coalesce(F.col("area").isin(list(areas)), F.lit(False)), "chosen").otherwise("others")
    )
    counts = R.backlog_counts(rows, ["group"])
    return counts.select("group", "total", "backlog", R.pct("backlog", "total").alias("rate_pct"))


def category_after_date_of(cleaned: DataFrame, category: str, start: datetime) -> DataFrame:
    rows = cleaned.where((F.col("category") == category) & (F.col("demand_ts") >= _wall_clock(start)))
    return rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(X.is_backlog("status")).alias("backlog")
    )


def year_volume_of(dashboard: DataFrame) -> DataFrame:
    """Tickets per year and in total (year null, there for an empty table too)."""
    years = dashboard.groupBy("year").agg(F.count(F.lit(1)).alias("tickets"))
    counts = years.unionByName(years.agg(F.lit(None).cast("int").alias("year"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets")))
    return counts.select("year", "tickets", X.thousands("tickets").alias("tickets_text"))


def distinct_choices_of(dashboard: DataFrame) -> DataFrame:
    """Dropdown choices: distinct years, areas and categories with their sorted position."""
    # The few combinations that occur, found in one pass over the tickets.
    found = dashboard.select("year", "area", "category").distinct().checkpoint()
    parts = []
    for col in ("year", "area", "category"):
        vals = R.distinct_sorted(found, col)
        number = F.col(col).cast("bigint") if col == "year" else F.lit(None).cast("bigint")
        parts.append(vals.select(F.lit(col).alias("column"), number.alias("_num"), F.col(col).cast("string").alias("value")))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    placed = R.row_positions(union, ["column", "_num", "value"], "_pos")
    firsts = placed.groupBy("column").agg(F.min("_pos").alias("_first"))
    return placed.join(F.broadcast(firsts), "column").select(
        "column", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("pos"), "value"
    )


# ---------------------------------------------------------------------------- jobs


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaned_table(spark, data_dir)


def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dashboard_table(spark, data_dir)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume_of(_clean(spark, data_dir))


def seasonality_top_categories(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    return seasonality_of(_clean(spark, data_dir), years)


def weekday_month_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_month_of(_clean(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_values(_clean(spark, data_dir), "area", k)


def status_share_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_share_top_areas_of(_clean(spark, data_dir))


def top_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_values(_clean(spark, data_dir), "street", k)


def status_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_balance_of(_clean(spark, data_dir))


def top_services_in_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_services_in_top_category_of(_clean(spark, data_dir))


def area_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_category_matrix_of(_clean(spark, data_dir))


def backlog_queue(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None, category: str | None = None) -> DataFrame:
    return backlog_queue_of(_clean(spark, data_dir), years, category)


def backlog_rate_focus(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None, areas: Sequence[str] | None = None) -> DataFrame:
    return backlog_rate_focus_of(_clean(spark, data_dir), years, areas)


def slowest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_categories_of(_clean(spark, data_dir))


def area_profile(spark: SparkSession, data_dir: str, min_volume: int = MIN_AREA_VOLUME) -> DataFrame:
    return area_profile_of(_dashboard(spark, data_dir), min_volume)


def bi_series(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    areas: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    mode: str = "manual",
) -> DataFrame:
    """Monthly series for chosen areas; by default the five busiest areas and categories of
    the dashboard table over all its years."""
    dash = _dashboard(spark, data_dir)
    if years is None:
        years = [r["year"] for r in R.distinct_sorted(dash, "year").collect()]
    if areas is None:
        areas = R.top_list(dash, "area", 5)
    if categories is None:
        categories = R.top_list(dash, "category", 5)
    if not areas:
        return spark.createDataFrame([], "month int, area string, total bigint, pending bigint, resolved bigint, "
                                         "pending_pct double, resolved_pct double, iso double")
    return bi_series_of(dash, years, areas, categories, mode)


def rate_volume_trend(spark: SparkSession, data_dir: str, min_volume: int = MIN_AREA_VOLUME) -> DataFrame:
    return S.linear_trend(area_profile_of(_dashboard(spark, data_dir), min_volume), "volume", "backlog_pct")


def area_backlog_vs_others(spark: SparkSession, data_dir: str, category: str | None = None, areas: Sequence[str] | None = None) -> DataFrame:
    """Backlog rate of one category in chosen areas against the rest; by default the most
    frequent category and the area with the longest backlog queue."""
    cleaned = _clean(spark, data_dir)
    if category is None:
        category = next(iter(R.top_list(cleaned, "category", 1)), None)
    if areas is None:
        areas = [r["area"] for r in backlog_queue_of(cleaned, None, None, 1).collect()]
    return area_backlog_vs_others_of(cleaned, category, areas)


def category_after_date(spark: SparkSession, data_dir: str, category: str | None = None, start: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Monthly volume and backlog of one category (by default the most frequent) from ``start``."""
    cleaned = _clean(spark, data_dir)
    if category is None:
        category = next(iter(R.top_list(cleaned, "category", 1)), None)
    return category_after_date_of(cleaned, category, start)


def year_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_volume_of(_dashboard(spark, data_dir))


def distinct_sorted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_choices_of(_dashboard(spark, data_dir))


def suggest_values(
    spark: SparkSession, data_dir: str, column: str = "area", text: str = "alto", chosen: Sequence[str] = ()
) -> DataFrame:
    """Type-ahead over dashboard areas or categories (default: areas containing 'alto').

    Once five areas are chosen, only these are returned.
    """
    if column not in ("area", "category"):
        raise ValueError("column must be 'area' or 'category'")
    if column == "area" and len(chosen) > 5:
        raise ValueError("at most 5 areas can be chosen")
    limit = len(chosen) if column == "area" and len(chosen) == 5 else 100
    return R.suggest(_dashboard(spark, data_dir), column, text, chosen, limit)


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (views under their names) that state what the jobs
# above return with their default parameters; the tests compare the jobs with them.

_CLEAN = f"({C.CLEAN_TICKETS_SQL})"
_DASH = f"({C.DASHBOARD_ROWS_SQL})"
_WAITING = ", ".join(f"'{s}'" for s in X.BACKLOG_STATUSES)


def _top_sql(source: str, col: str, k: int) -> str:
    return (f"SELECT {col} FROM {source} t WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT {k}")


def _ranked_sql(source: str, col: str, k: int, name: str = "tickets", where: str = "TRUE") -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {name} DESC, {col})::INT AS rank, {col}, {name}
FROM (SELECT {col}, count(*) AS {name} FROM {source} t WHERE {col} IS NOT NULL AND {where}
      GROUP BY {col} ORDER BY {name} DESC, {col} LIMIT {k}) r
"""


# Tickets per month from 2020 to 31 December 2025 00:00, latest month dropped.
MONTHLY_VOLUME_SQL = f"""
WITH m AS (SELECT year_month, count(*) AS tickets FROM {_CLEAN} c
           WHERE demand_ts BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00' GROUP BY year_month)
SELECT * FROM m WHERE year_month < (SELECT max(year_month) FROM m)
"""

# Monthly volume of the five most frequent categories.
SEASONALITY_TOP_CATEGORIES_SQL = f"""
SELECT month, category, count(*) AS tickets FROM {_CLEAN} c
WHERE category IN ({_top_sql(_CLEAN, 'category', 5)}) GROUP BY month, category
"""

# Volume by weekday and month.
WEEKDAY_MONTH_HEAT_SQL = f"""
SELECT weekday_name, isodow(demand_ts)::INT AS weekday_order, month, count(*) AS tickets FROM {_CLEAN} c GROUP BY ALL
"""

# The ten busiest areas.
TOP_AREAS_SQL = _ranked_sql(_CLEAN, "area", 10)

# The ten busiest streets.
TOP_STREETS_SQL = _ranked_sql(_CLEAN, "street", 10)

# Status mix in the five busiest areas.
STATUS_SHARE_TOP_AREAS_SQL = f"""
SELECT area, status, tickets, tickets * 100.0 / sum(tickets) OVER (PARTITION BY area) AS percent
FROM (SELECT area, status, count(*) AS tickets FROM {_CLEAN} c
      WHERE status IS NOT NULL AND area IN ({_top_sql(_CLEAN, 'area', 5)}) GROUP BY area, status) s
"""

# Share of each status.
STATUS_BALANCE_SQL = f"""
SELECT status, count(*) AS tickets, count(*) * 100.0 / (SELECT count(status) FROM {_CLEAN} x) AS percent
FROM {_CLEAN} c WHERE status IS NOT NULL GROUP BY status
"""

# The ten most frequent services inside the most frequent category.
TOP_SERVICES_IN_TOP_CATEGORY_SQL = f"""
WITH top AS ({_top_sql(_CLEAN, 'category', 1)})
SELECT (SELECT category FROM top) AS category, rank, service, tickets
FROM ({_ranked_sql(_CLEAN, 'service', 10, where="category = (SELECT category FROM top)")}) r
"""

# Busiest areas against most frequent categories, zeros included.
AREA_CATEGORY_MATRIX_SQL = f"""
WITH a AS ({_top_sql(_CLEAN, 'area', 10)}), k AS ({_top_sql(_CLEAN, 'category', 10)}),
n AS (SELECT area, category, count(*) AS tickets FROM {_CLEAN} c GROUP BY area, category)
SELECT a.area, k.category, coalesce(n.tickets, 0)::BIGINT AS tickets
FROM a CROSS JOIN k LEFT JOIN n ON n.area = a.area AND n.category = k.category
"""

# Areas with most waiting tickets within the five most frequent categories.
BACKLOG_QUEUE_SQL = _ranked_sql(
    _CLEAN, "area", 10, "backlog_tickets",
    where=f"status IN ({_WAITING}) AND category IN ({_top_sql(_CLEAN, 'category', 5)})",
)

# Backlog rate by area and category in the five areas with the longest queues.
BACKLOG_RATE_FOCUS_SQL = f"""
SELECT area, category, count(status) AS total, count(*) FILTER (WHERE status IN ({_WAITING})) AS backlog,
       CASE WHEN count(status) > 0 THEN count(*) FILTER (WHERE status IN ({_WAITING})) * 100.0 / count(status) END AS rate_pct
FROM {_CLEAN} c
WHERE category IN ({_top_sql(_CLEAN, 'category', 5)})
  AND area IN (SELECT area FROM ({_ranked_sql(_CLEAN, 'area', 5, 'backlog_tickets', where=f"status IN ({_WAITING}) AND category IN ({_top_sql(_CLEAN, 'category', 5)})")}) q)
GROUP BY area, category
"""

# The ten categories with the longest mean whole days to resolution.
SLOWEST_CATEGORIES_SQL = f"""
WITH r AS (SELECT category, floor((epoch_us(last_status_ts) - epoch_us(demand_ts)) / 86400000000.0) AS days
           FROM {_CLEAN} c WHERE status = '{X.RESOLVED_STATUS}' AND last_status_ts IS NOT NULL),
m AS (SELECT category, round_even(avg(days), 0)::DOUBLE AS mean_days FROM r
      WHERE days >= 0 AND strip_accents(replace(category, 'Ã' || chr(154), 'U')) <> '{REPORTS_CATEGORY}'  GROUP BY category)
SELECT row_number() OVER (ORDER BY mean_days DESC, category)::INT AS rank, category, mean_days
FROM (SELECT * FROM m ORDER BY mean_days DESC, category LIMIT 10) t
"""

# Area volume, backlog and rates for areas above 500 tickets.
AREA_PROFILE_SQL = f"""
SELECT area, volume, backlog, volume - backlog AS resolved, backlog * 100.0 / volume AS backlog_pct,
       (volume - backlog) * 100.0 / volume AS resolved_pct
FROM (SELECT area, count(*) AS volume, count(*) FILTER (WHERE status IN ({_WAITING})) AS backlog FROM {_DASH} d GROUP BY area) p
WHERE volume > {MIN_AREA_VOLUME}
"""

# Least-squares line of backlog rate on volume across profiled areas.
RATE_VOLUME_TREND_SQL = f"""
SELECT CASE WHEN var_pop(volume) > 0 THEN regr_slope(backlog_pct, volume) END AS slope,
       CASE WHEN var_pop(volume) > 0 THEN regr_intercept(backlog_pct, volume) END AS intercept,
       min(volume) AS x_min, max(volume) AS x_max,
       CASE WHEN var_pop(volume) > 0 THEN regr_slope(backlog_pct, volume) * min(volume) + regr_intercept(backlog_pct, volume) END AS y_at_min,
       CASE WHEN var_pop(volume) > 0 THEN regr_slope(backlog_pct, volume) * max(volume) + regr_intercept(backlog_pct, volume) END AS y_at_max
FROM ({AREA_PROFILE_SQL}) p
"""

# Dashboard tickets per year and in total, with '.' thousands separators.
YEAR_VOLUME_SUMMARY_SQL = f"""
SELECT year, count(*) AS tickets, replace(format('{{:,}}', count(*)), ',', '.') AS tickets_text
FROM {_DASH} d GROUP BY ROLLUP (year)
"""

# Monthly volume and backlog of the most frequent category from 1 January 2025.
CATEGORY_AFTER_DATE_SQL = f"""
SELECT year_month, count(*) AS tickets, count(*) FILTER (WHERE status IN ({_WAITING})) AS backlog FROM {_CLEAN} c
WHERE category = ({_top_sql(_CLEAN, 'category', 1)}) AND demand_ts >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY year_month
"""

# Backlog rate of the most frequent category in the area with the longest queue against the rest.
AREA_BACKLOG_VS_OTHERS_SQL = f"""
SELECT CASE WHEN area IS NOT NULL AND area IN (SELECT area FROM ({_ranked_sql(_CLEAN, 'area', 1, 'backlog_tickets', where=f"status IN ({_WAITING}) AND category IN ({_top_sql(_CLEAN, 'category', 5)})")}) q)
            THEN 'chosen' ELSE 'others' END AS "group",
       count(status) AS total, count(*) FILTER (WHERE status IN ({_WAITING})) AS backlog,
       CASE WHEN count(status) > 0 THEN count(*) FILTER (WHERE status IN ({_WAITING})) * 100.0 / count(status) END AS rate_pct
FROM {_CLEAN} c WHERE category = ({_top_sql(_CLEAN, 'category', 1)}) GROUP BY 1
"""
