"""Every query that has reference SQL gives exactly the rows DuckDB gives over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from civitas.plans import areas, cleaning, figures

CASES = [
    (cleaning, "parse_mixed_dates", "PARSE_MIXED_DATES_SQL"),
    (cleaning, "clean_tickets", "CLEAN_TICKETS_SQL"),
    (cleaning, "whole_days_between", "WHOLE_DAYS_BETWEEN_SQL"),
    (cleaning, "normalise_status_values", "NORMALISE_STATUS_VALUES_SQL"),
    (cleaning, "consolidate_categories", "CONSOLIDATE_CATEGORIES_SQL"),
    (cleaning, "strip_accents_text", "STRIP_ACCENTS_TEXT_SQL"),
    (cleaning, "calendar_features", "CALENDAR_FEATURES_SQL"),
    (cleaning, "located_top_categories", "LOCATED_TOP_CATEGORIES_SQL"),
    (cleaning, "resolution_day_limit", "RESOLUTION_DAY_LIMIT_SQL"),
    (cleaning, "build_train_bottleneck", "TRAIN_BOTTLENECK_SQL"),
    (cleaning, "build_train_resolution", "TRAIN_RESOLUTION_SQL"),
    (figures, "monthly_volume", "MONTHLY_VOLUME_SQL"),
    (figures, "seasonality_top_categories", "SEASONALITY_TOP_CATEGORIES_SQL"),
    (figures, "weekday_month_heat", "WEEKDAY_MONTH_HEAT_SQL"),
    (figures, "top_areas", "TOP_AREAS_SQL"),
    (figures, "top_streets", "TOP_STREETS_SQL"),
    (figures, "status_share_top_areas", "STATUS_SHARE_TOP_AREAS_SQL"),
    (figures, "status_balance", "STATUS_BALANCE_SQL"),
    (figures, "top_services_in_top_category", "TOP_SERVICES_IN_TOP_CATEGORY_SQL"),
    (figures, "area_category_matrix", "AREA_CATEGORY_MATRIX_SQL"),
    (figures, "backlog_queue", "BACKLOG_QUEUE_SQL"),
    (figures, "backlog_rate_focus", "BACKLOG_RATE_FOCUS_SQL"),
    (figures, "slowest_categories", "SLOWEST_CATEGORIES_SQL"),
    (figures, "area_profile", "AREA_PROFILE_SQL"),
    (figures, "rate_volume_trend", "RATE_VOLUME_TREND_SQL"),
    (figures, "year_volume_summary", "YEAR_VOLUME_SUMMARY_SQL"),
    (figures, "category_after_date", "CATEGORY_AFTER_DATE_SQL"),
    (figures, "area_backlog_vs_others", "AREA_BACKLOG_VS_OTHERS_SQL"),
    (areas, "spearman_area_metrics", "SPEARMAN_AREA_METRICS_SQL"),
    (areas, "standardise_area_metrics", "STANDARDISE_AREA_METRICS_SQL"),
]


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "tickets_raw.parquet")):
        pytest.skip("no ticket tables in this folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("tickets_raw", "export_lines", "score_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_reference_sql(spark, folder, duck, module, job, sql):
    got = _rows(getattr(module, job)(spark, folder).collect())
    want = _rows(duck.execute(getattr(module, sql)).fetchall())
    assert got == want
