"""From raw export rows to the cleaned ticket table, the two training sets and the
dashboard table.

Every builder takes a DataFrame of raw ticket rows (the columns of ``tickets_raw``) and
returns a lazy DataFrame, so Catalyst prunes the columns a caller does not use.  The
``*_job`` style functions of ``(spark, data_dir)`` read the tables of a data folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civitas.functions import dates as D
from civitas.functions import text as X
from civitas.sources import tables
from civitas.session import work_path

log = logging.getLogger(__name__)

RAW_TABLE = "tickets_raw"

# Years the dashboard covers.
DASHBOARD_YEARS = (2020, 2026)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("demand_ts", T.TimestampType()),
        T.StructField("area", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bottleneck", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("last_status_ts", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("street", T.StringType()),
    ]
)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, RAW_TABLE)


_KEPT: dict = {}


def _kept_key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), name, tables.content_signature(spark, tables.table_path(data_dir, RAW_TABLE))


def kept_table(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A table derived from the raw tickets, built once per session and raw table state and
    kept (memory, spilling to disk) for all later queries; lost blocks are rebuilt from the plan."""
    key = _kept_key(spark, data_dir, name)
    if key not in _KEPT:
        _KEPT[key] = build()
    # A cleared cache forgets the rows but not the plan.
    if not _KEPT[key].storageLevel.useMemory:
        _KEPT[key].persist(StorageLevel.MEMORY_AND_DISK)
    return _KEPT[key]


def base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning pass over a data folder's raw tickets, planned anew for each job, so that a job
    reads and cleans only the columns it uses."""
    return cleaned_base(read_raw(spark, data_dir))


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned tickets of a data folder."""
    return clean_of(base_table(spark, data_dir))


# ---------------------------------------------------------------------------- builders


def parsed_dates(raw: DataFrame) -> DataFrame:
    """Raw date texts next to their parses, one row per raw row."""
    return _stripped(raw, "data_demanda", "data_ult_situacao").select(
        "data_demanda",
        D.parse_stripped_ts("_dd").alias("demand_ts"),
        "data_ult_situacao",
        D.parse_stripped_ts("_du").alias("last_status_ts"),
    )


def _coordinate(raw: DataFrame, name: str):
    if name not in raw.columns:
        return F.lit(None).cast("double").alias(name)
    return F.col(name).try_cast("double").alias(name)


def _stripped(raw: DataFrame, *cols: str) -> DataFrame:
    """Raw rows with the date texts stripped once (``_dd``, ``_du``), so the parse that follows
    reads a column instead of repeating the strip in every pattern."""
    return raw.select(
        *cols,
        X.strip_ws("data_demanda").alias("_dd"),
        X.strip_ws("data_ult_situacao").alias("_du"),
    )


CLEAN_COLUMNS = (
    "source_file", "demand_ts", "last_status_ts", "area", "category", "service", "street", "status",
    "latitude", "longitude", "year_month", "month", "weekday_name",
)


def clean(raw: DataFrame) -> DataFrame:
    """The cleaned ticket table: rows whose opening date parses, repeated rows kept.

    Text is stripped of Unicode white space and upper-cased; categories and statuses are
    merged into their families; service and street also lose their accents.
    """
    return clean_of(cleaned_base(raw))


def clean_of(base: DataFrame) -> DataFrame:
    return base.select(*CLEAN_COLUMNS)


def cleaned_base(raw: DataFrame) -> DataFrame:
    """The cleaned columns plus ``status_text``, the status stripped and upper-cased but not
    merged (the resolution training set selects on it), ``has_place`` (area and category
    present) and ``has_status``.

    The opening date is parsed inside a generator: a filter on a plain column would move below
    its parse and repeat it. The two flags read the raw texts for the same reason.
    """
    text_cols = ["source_file", "bairro", "gruposervico_descricao", "servico_descricao", "logradouro", "situacao"]
    coords = [c for c in ("latitude", "longitude") if c in raw.columns]
    staged = _stripped(raw, *text_cols, *coords)
    return (
        staged.select("*", F.explode_outer(F.array(D.parse_stripped_ts("_dd"))).alias("demand_ts"))
        .where(F.col("demand_ts").isNotNull())
        .select(
            "source_file",
            "demand_ts",
            D.parse_stripped_ts("_du").alias("last_status_ts"),
            X.clean_text("bairro").alias("area"),
            X.clean_category("gruposervico_descricao").alias("category"),
            X.normalise_name("servico_descricao").alias("service"),
            X.normalise_name("logradouro").alias("street"),
            X.clean_status("situacao").alias("status"),
            X.clean_text("situacao").alias("status_text"),
            _coordinate(raw, "latitude"),
            _coordinate(raw, "longitude"),
            (F.col("bairro").isNotNull() & F.col("gruposervico_descricao").isNotNull()).alias("has_place"),
            F.col("situacao").isNotNull().alias("has_status"),
        )
        .withColumns(
            {
                "year_month": D.year_month("demand_ts"),
                "month": F.month("demand_ts"),
                "weekday_name": D.weekday_name("demand_ts"),
            }
        )
    )


def bottleneck_rows(raw: DataFrame) -> DataFrame:
    """Bottleneck training rows: opening date, area, category, status present; target 1 when
    the status is a waiting state."""
    return bottleneck_rows_of(cleaned_base(raw))


def bottleneck_rows_of(base: DataFrame) -> DataFrame:
    return (
        base
        .where(F.col("has_place") & F.col("has_status"))
        .select(
            "demand_ts",
            "area",
            "category",
            "status",
            F.month("demand_ts").alias("month"),
            D.weekday_num("demand_ts").alias("weekday_num"),
            X.is_backlog("status").cast("bigint").alias("bottleneck"),
        )
    )


def resolution_candidates(raw: DataFrame) -> DataFrame:
    """Resolved tickets with both dates, area and category, and their whole days to resolve.

    The status is stripped and upper-cased only (not merged), and must be exactly 'ATENDIDA'.
    """
    return resolution_candidates_of(cleaned_base(raw))


def resolution_candidates_of(base: DataFrame) -> DataFrame:
    resolved = base.where(F.col("has_place") & (F.col("status_text") == F.lit(X.RESOLVED_STATUS)))
    # As for the opening date: parsed once, then filtered.
    ended = resolved.select(
        "demand_ts", "area", "category", F.col("status_text").alias("status"), F.explode_outer(F.array("last_status_ts")).alias("last_status_ts")
    )
    return ended.where(F.col("last_status_ts").isNotNull()).select(
        "demand_ts", "last_status_ts", "area", "category", "status", D.whole_days("last_status_ts", "demand_ts").alias("days")
    )


def day_limit(candidates: DataFrame, q: float = 0.9):
    """Exact ``q`` quantile of days (linear interpolation), as a scalar subquery column."""
    return candidates.select(F.percentile("days", F.lit(q))).scalar()


def resolution_rows(raw: DataFrame, q: float = 0.9) -> DataFrame:
    """Resolution training rows: resolved tickets with 0 <= days <= the ``q`` quantile."""
    return resolution_rows_of(resolution_candidates(raw), q)


def resolution_rows_of(cand: DataFrame, q: float = 0.9) -> DataFrame:
    limit = day_limit(cand, q)
    return cand.where((F.col("days") >= 0) & (F.col("days") <= limit)).select(
        "demand_ts",
        "last_status_ts",
        "area",
        "category",
        "status",
        "days",
        F.month("demand_ts").alias("month"),
        F.year("demand_ts").alias("year"),
        D.weekday_num("demand_ts").alias("weekday_num"),
    )


def training_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bottleneck and resolution training rows from one cleaning pass, which is kept (memory, spilling to disk) because
    training reads both sets many times."""
    base = cleaned_base(raw).where("has_place").select(
        "demand_ts", "last_status_ts", "area", "category", "status", "status_text", "has_place", "has_status"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return bottleneck_rows_of(base), resolution_rows_of(resolution_candidates_of(base))


def day_limit_summary(raw: DataFrame, q: float = 0.9) -> DataFrame:
    """One row: candidates ``n``, the day ``limit`` and the rows ``kept`` under it."""
    return day_limit_summary_of(resolution_candidates(raw), q)


def day_limit_summary_of(cand: DataFrame, q: float = 0.9) -> DataFrame:
    limit = day_limit(cand, q)
    return cand.agg(
        F.count(F.lit(1)).alias("n"),
        F.first(limit.cast("double")).alias("limit"),
        F.count_if((F.col("days") >= 0) & (F.col("days") <= limit)).alias("kept"),
    ).select("n", F.when(F.col("n") > 0, F.col("limit")).alias("limit"), "kept")


def natural_key_groups(cleaned: DataFrame, keys: Sequence[str] = ("demand_ts", "area", "category")) -> DataFrame:
    """One row per natural key (null equals null) with its row count and the last-status date,
    service and street of one of its rows (the smallest, so the choice is repeatable)."""
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("last_status_ts", "service", "street")).alias("_pick"),
    ).select(*keys, "rows", "_pick.last_status_ts", "_pick.service", "_pick.street")


def enriched(raw: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS) -> DataFrame:
    """The dashboard table: bottleneck rows of the given years with last-status date, service
    and street of one cleaned row of the same natural key, and repaired category names."""
    return enriched_of(cleaned_base(raw), years)


def enriched_of(base: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS) -> DataFrame:
    keys = Window.partitionBy("demand_ts", "area", "category")
    picked = base.where(F.year("demand_ts").between(*years)).withColumn(
        "_pick", F.min(F.struct("last_status_ts", "service", "street")).over(keys)
    )
    return picked.where(F.col("has_place") & F.col("has_status")).select(
        "demand_ts",
        "area",
        X.repair_mojibake("category").alias("category"),
        "status",
        X.is_backlog("status").cast("bigint").alias("bottleneck"),
        "month",
        F.year("demand_ts").alias("year"),
        "weekday_name",
        "_pick.last_status_ts",
        "_pick.service",
        "_pick.street",
    )


def area_status_counts(raw: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS) -> DataFrame:
    """``(area, status, tickets)``: the rows of the dashboard table counted by area and status.

    Raw spellings are counted first, so that each is cleaned once and not for every ticket; an area or status with
    several spellings has several rows.
    """
    placed = raw.where(F.col("bairro").isNotNull() & F.col("gruposervico_descricao").isNotNull() & F.col("situacao").isNotNull())
    opened = _stripped(placed, "bairro", "situacao").select("bairro", "situacao", F.explode_outer(F.array(D.parse_stripped_ts("_dd"))).alias("demand_ts"))
    counts = opened.where(F.year("demand_ts").between(*years)).groupBy("bairro", "situacao").agg(F.count(F.lit(1)).alias("tickets"))
    return counts.select(X.clean_text("bairro").alias("area"), X.clean_status("situacao").alias("status"), "tickets")


def calendar_feature_rows(base: DataFrame, rainy_months=D.RAINY_MONTHS) -> DataFrame:
    """Model calendar features of every bottleneck row."""
    cal = D.calendar_columns("demand_ts", rainy_months)
    return bottleneck_rows_of(base).select("demand_ts", *[cal[k].alias(k) for k in
                                                      ("year", "month", "day_of_month", "weekday_num", "quarter", "iso_week", "rainy")])


# ---------------------------------------------------------------------------- jobs


def _output(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else work_path(spark, name)


def clean_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned ticket table and return it; logs the rows dropped for lacking an
    opening date."""
    read, kept = Observation("rows read"), Observation("rows kept")
    raw = read_raw(spark, data_dir).observe(read, F.count(F.lit(1)).alias("rows"))
    rows = clean(raw).observe(kept, F.count(F.lit(1)).alias("rows"))
    version = tables.write_version(rows, _output(spark, out_dir, "tickets_clean"))
    total = read.get.get("rows", 0)
    log.info("cleaned tickets: %s raw rows, %s dropped without an opening date", total, total - kept.get.get("rows", 0))
    return spark.read.parquet(version)


def build_train_bottleneck(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bottleneck training set as a new version; logs the rows written."""
    return write_bottleneck(spark, bottleneck_rows_of(base_table(spark, data_dir)), out_dir)


def write_bottleneck(spark: SparkSession, rows: DataFrame, out_dir: str | None) -> DataFrame:
    version = tables.write_version(rows, _output(spark, out_dir, "train_bottleneck"))
    written = spark.read.parquet(version)
    log.info("bottleneck training set: %d rows written to %s", written.count(), version)
    return written


def build_train_resolution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the days-to-resolve training set as a new version; logs the day limit used."""
    return write_resolution(spark, resolution_candidates_of(base_table(spark, data_dir)), out_dir)


def write_resolution(spark: SparkSession, candidates: DataFrame, out_dir: str | None) -> DataFrame:
    # The candidates feed the limit, the written rows and the log line: compute them once.
    cand = candidates.persist(StorageLevel.MEMORY_AND_DISK)
    version = tables.write_version(resolution_rows_of(cand), _output(spark, out_dir, "train_resolution"))
    summary = day_limit_summary_of(cand).first()
    cand.unpersist()
    log.info("resolution training set: day limit %s over %s resolved tickets, %s kept",
             summary["limit"], summary["n"], summary["kept"])
    return spark.read.parquet(version)


def resolution_day_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_limit_summary_of(resolution_candidates_of(base_table(spark, data_dir)))


def enrich_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table, loaded once and kept for all dashboard queries; a missing raw
    table gives an empty table with its columns."""
    path = tables.table_path(data_dir, RAW_TABLE)
    if not _path_exists(spark, path):
        log.warning("raw tickets missing at %s; dashboard table is empty", path)
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return kept_table(spark, data_dir, "dashboard", lambda: enriched_of(base_table(spark, data_dir)))


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``enrich_tickets`` for one job: the kept table where it is loaded, else planned anew,
    so that the job builds only the columns it uses."""
    return enrich_tickets(spark, data_dir) if _dashboard_at_hand(spark, data_dir) else enriched_of(base_table(spark, data_dir))


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(area, status, tickets)``: the rows of ``dashboard_table`` counted by area and status."""
    if _dashboard_at_hand(spark, data_dir):
        return enrich_tickets(spark, data_dir).groupBy("area", "status").agg(F.count(F.lit(1)).alias("tickets"))
    return area_status_counts(read_raw(spark, data_dir))


def _dashboard_at_hand(spark: SparkSession, data_dir: str) -> bool:
    """Whether the dashboard table is loaded, or empty for lack of a raw table."""
    kept = _KEPT.get(_kept_key(spark, data_dir, "dashboard"))
    return (kept is not None and kept.storageLevel.useMemory) or not _path_exists(spark, tables.table_path(data_dir, RAW_TABLE))


def _path_exists(spark: SparkSession, path: str) -> bool:
    return tables.path_exists(spark, path)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_dates(read_raw(spark, data_dir))


def whole_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_table(spark, data_dir).where(F.col("last_status_ts").isNotNull())
    return cleaned.select("demand_ts", "last_status_ts", D.whole_days("last_status_ts", "demand_ts").alias("days"))


def normalise_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw status spelling, its merged status, whether it waits, and its row count.
    The cleaning expressions run once per distinct spelling, after the aggregation."""
    raw = read_raw(spark, data_dir)
    counts = raw.where(F.col("situacao").isNotNull()).groupBy("situacao").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "situacao",
        X.clean_status("situacao").alias("status"),
        X.is_backlog(X.clean_status("situacao")).alias("backlog"),
        "rows",
    )


def consolidate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    counts = (raw.where(F.col("gruposervico_descricao").isNotNull())
              .groupBy("gruposervico_descricao").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("gruposervico_descricao", X.clean_category("gruposervico_descricao").alias("category"), "rows")


def strip_accents_text(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    parts = []
    for source, label in (("servico_descricao", "service"), ("logradouro", "street")):
        distinct = raw.where(F.col(source).isNotNull()).select(F.col(source).alias("raw")).distinct()
        parts.append(distinct.select(F.lit(label).alias("column"), "raw", X.normalise_name("raw").alias("normalised")))
    return parts[0].unionByName(parts[1])


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    values = raw.select(X.clean_text("gruposervico_descricao").alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", X.repair_mojibake("value").alias("repaired"))


def abbreviate_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = base_table(spark, data_dir).where(F.col("area").isNotNull()).select("area").distinct()
    return areas.select("area", X.abbreviate("area").alias("short"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_feature_rows(base_table(spark, data_dir))


def dedup_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return natural_key_groups(base_table(spark, data_dir))


def located_top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rows with a location and their ``k`` most frequent raw service groups, as written;
    logs the total and located row counts."""
    from civitas.operators.relational import top_values

    raw = read_raw(spark, data_dir)
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    counts = raw.agg(F.count(F.lit(1)).alias("total"), F.count_if(located).alias("located")).first()
    log.info("export smoke check: %s rows, %s with a location", counts["total"], counts["located"])
    return top_values(raw.where(located), "gruposervico_descricao", k)


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that state
# what the jobs above return; the tests compare the jobs with them.

_WS = X.WHITESPACE


def _duck_ts(c: str) -> str:
    """DuckDB expression parsing a stripped date text by the export spellings."""
    iso = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?$"
    slash = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2}))?$"

    def g(p, i):
        return f"regexp_extract({c}, '{p}', {i})"

    def hm_ok(h, m, s="'00'"):
        return (f"coalesce(try_cast(nullif({h}, '') AS INT), 0) < 24 AND coalesce(try_cast(nullif({m}, '') AS INT), 0) < 60 "
                f"AND coalesce(try_cast(nullif({s}, '') AS INT), 0) < 60")

    iso_text = (f"{g(iso, 1)} || '-' || {g(iso, 2)} || '-' || {g(iso, 3)} || ' ' || coalesce(nullif({g(iso, 4)}, ''), '00') || ':' || "
                f"coalesce(nullif({g(iso, 5)}, ''), '00') || ':' || coalesce(nullif({g(iso, 6)}, ''), '00') || '.' || "
                f"rpad(left({g(iso, 7)}, 6), 6, '0')")
    a, b = f"try_cast({g(slash, 1)} AS INT)", f"try_cast({g(slash, 2)} AS INT)"
    month = f"(CASE WHEN {a} <= 12 THEN {a} ELSE {b} END)"
    day = f"(CASE WHEN {a} <= 12 THEN {b} ELSE {a} END)"
    slash_text = (f"{g(slash, 3)} || '-' || lpad({month}::VARCHAR, 2, '0') || '-' || lpad({day}::VARCHAR, 2, '0') || ' ' || "
                  f"coalesce(nullif({g(slash, 4)}, ''), '00') || ':' || coalesce(nullif({g(slash, 5)}, ''), '00') || ':00'")
    return f"""(CASE
      WHEN regexp_full_match({c}, '{iso[1:-1]}') THEN
        CASE WHEN {hm_ok(g(iso, 4), g(iso, 5), g(iso, 6))} THEN try_cast({iso_text} AS TIMESTAMP) END
      WHEN regexp_full_match({c}, '\\d{{8}}') THEN try_cast(substr({c}, 1, 4) || '-' || substr({c}, 5, 2) || '-' || substr({c}, 7, 2) AS TIMESTAMP)
      WHEN regexp_full_match({c}, '\\d{{4}}') THEN try_cast({c} || '-01-01' AS TIMESTAMP)
      WHEN regexp_full_match({c}, '{slash[1:-1]}') THEN
        CASE WHEN {hm_ok(g(slash, 4), g(slash, 5))} THEN try_cast({slash_text} AS TIMESTAMP) END
    END)"""


def _duck_upper(c: str) -> str:
    return f"upper(replace(trim({c}, '{_WS}'), 'ß', 'ss'))"


def _duck_rules(c: str, rules) -> str:
    whens = " ".join(f"WHEN contains({c}, '{stem}') THEN '{label}'" for stem, label in rules)
    return f"(CASE {whens} ELSE {c} END)"


DUCK_STRIPPED_SQL = f"""
SELECT *, trim(data_demanda, '{_WS}') AS _dd, trim(data_ult_situacao, '{_WS}') AS _du FROM tickets_raw
"""

# The cleaned ticket table.
CLEAN_TICKETS_SQL = f"""
WITH s AS ({DUCK_STRIPPED_SQL}),
p AS (
  SELECT source_file,
         {_duck_ts('_dd')} AS demand_ts,
         {_duck_ts('_du')} AS last_status_ts,
         {_duck_upper('bairro')} AS area,
         {_duck_rules(_duck_upper('gruposervico_descricao'), X.CATEGORY_RULES)} AS category,
         strip_accents({_duck_upper('servico_descricao')}) AS service,
         strip_accents({_duck_upper('logradouro')}) AS street,
         {_duck_rules(_duck_upper('situacao'), X.STATUS_RULES)} AS status,
         latitude, longitude
  FROM s)
SELECT *, strftime(demand_ts, '%Y-%m') AS year_month, month(demand_ts)::INT AS month, dayname(demand_ts) AS weekday_name
FROM p WHERE demand_ts IS NOT NULL
"""

_BACKLOG_SQL = ", ".join(f"'{s}'" for s in X.BACKLOG_STATUSES)

# Bottleneck training rows.
TRAIN_BOTTLENECK_SQL = f"""
SELECT demand_ts, area, category, status, month(demand_ts)::INT AS month, (isodow(demand_ts) - 1)::INT AS weekday_num,
       (CASE WHEN status IN ({_BACKLOG_SQL}) THEN 1 ELSE 0 END)::BIGINT AS bottleneck
FROM ({CLEAN_TICKETS_SQL}) c
WHERE area IS NOT NULL AND category IS NOT NULL AND status IS NOT NULL
"""

_RESOLUTION_CANDIDATES_SQL = f"""
SELECT demand_ts, last_status_ts, area, category, status,
       floor((epoch_us(last_status_ts) - epoch_us(demand_ts)) / 86400000000.0)::BIGINT AS days
FROM (
  SELECT {_duck_ts('_dd')} AS demand_ts, {_duck_ts('_du')} AS last_status_ts,
         {_duck_upper('bairro')} AS area,
         {_duck_rules(_duck_upper('gruposervico_descricao'), X.CATEGORY_RULES)} AS category,
         {_duck_upper('situacao')} AS status
  FROM ({DUCK_STRIPPED_SQL}) s) p
WHERE demand_ts IS NOT NULL AND last_status_ts IS NOT NULL AND area IS NOT NULL AND category IS NOT NULL
  AND status = '{X.RESOLVED_STATUS}'
"""

# Resolution training rows: resolved tickets with 0 <= days <= the 0.9 quantile.
TRAIN_RESOLUTION_SQL = f"""
WITH c AS ({_RESOLUTION_CANDIDATES_SQL}), lim AS (SELECT quantile_cont(days, 0.9) AS q FROM c)
SELECT demand_ts, last_status_ts, area, category, status, days, month(demand_ts)::INT AS month,
       year(demand_ts)::INT AS year, (isodow(demand_ts) - 1)::INT AS weekday_num
FROM c, lim WHERE days >= 0 AND days <= lim.q
"""

# Day limit of the resolution training set.
RESOLUTION_DAY_LIMIT_SQL = f"""
WITH c AS ({_RESOLUTION_CANDIDATES_SQL}), lim AS (SELECT count(*) AS n, quantile_cont(days, 0.9)::DOUBLE AS q FROM c)
SELECT lim.n AS n, lim.q AS "limit", (SELECT count(*) FROM c WHERE days >= 0 AND days <= lim.q) AS kept FROM lim
"""

# Raw date texts and their parses.
PARSE_MIXED_DATES_SQL = f"""
SELECT data_demanda, {_duck_ts('_dd')} AS demand_ts, data_ult_situacao, {_duck_ts('_du')} AS last_status_ts
FROM ({DUCK_STRIPPED_SQL}) s
"""

# Whole days from opening to last status.
WHOLE_DAYS_BETWEEN_SQL = f"""
SELECT demand_ts, last_status_ts, floor((epoch_us(last_status_ts) - epoch_us(demand_ts)) / 86400000000.0)::BIGINT AS days
FROM ({CLEAN_TICKETS_SQL}) c WHERE last_status_ts IS NOT NULL
"""

# Raw status spellings, merged status, waiting flag and rows.
NORMALISE_STATUS_VALUES_SQL = f"""
SELECT situacao, {_duck_rules(_duck_upper('situacao'), X.STATUS_RULES)} AS status,
       {_duck_rules(_duck_upper('situacao'), X.STATUS_RULES)} IN ({_BACKLOG_SQL}) AS backlog, count(*) AS rows
FROM tickets_raw WHERE situacao IS NOT NULL GROUP BY situacao
"""

# Raw service-group spellings, consolidated category and rows.
CONSOLIDATE_CATEGORIES_SQL = f"""
SELECT gruposervico_descricao, {_duck_rules(_duck_upper('gruposervico_descricao'), X.CATEGORY_RULES)} AS category, count(*) AS rows
FROM tickets_raw WHERE gruposervico_descricao IS NOT NULL GROUP BY gruposervico_descricao
"""

# Accent-free forms of service and street names.
STRIP_ACCENTS_TEXT_SQL = f"""
SELECT DISTINCT 'service' AS "column", servico_descricao AS raw, strip_accents({_duck_upper('servico_descricao')}) AS normalised
FROM tickets_raw WHERE servico_descricao IS NOT NULL
UNION ALL
SELECT DISTINCT 'street', logradouro, strip_accents({_duck_upper('logradouro')}) FROM tickets_raw WHERE logradouro IS NOT NULL
"""

# Model calendar features of the bottleneck rows.
CALENDAR_FEATURES_SQL = f"""
SELECT demand_ts, year(demand_ts)::INT AS year, month(demand_ts)::INT AS month, day(demand_ts)::INT AS day_of_month,
       (isodow(demand_ts) - 1)::INT AS weekday_num, quarter(demand_ts)::INT AS quarter, weekofyear(demand_ts)::INT AS iso_week,
       (CASE WHEN month(demand_ts) IN ({", ".join(str(m) for m in D.RAINY_MONTHS)}) THEN 1 ELSE 0 END)::INT AS rainy
FROM ({TRAIN_BOTTLENECK_SQL}) b
"""

# Located rows and their five most frequent raw service groups.
LOCATED_TOP_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY tickets DESC, gruposervico_descricao)::INT AS rank, gruposervico_descricao, tickets
FROM (SELECT gruposervico_descricao, count(*) AS tickets FROM tickets_raw
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND gruposervico_descricao IS NOT NULL
      GROUP BY 1 ORDER BY tickets DESC, gruposervico_descricao LIMIT 5) t
"""

# The dashboard rows as far as the profile and volume queries need them (area, status, year).
DASHBOARD_ROWS_SQL = f"""
SELECT *, year(demand_ts)::INT AS year FROM ({TRAIN_BOTTLENECK_SQL}) b WHERE year(demand_ts) BETWEEN {DASHBOARD_YEARS[0]} AND {DASHBOARD_YEARS[1]}
"""
