"""Column expressions: text normalisation, date parsing, calendar parts."""

from civitas.functions.dates import (
    calendar_columns,
    make_date_or_null,
    parse_mixed_ts,
    rainy,
    weekday_name,
    weekday_num,
    whole_days,
    year_month,
)
from civitas.functions.text import (
    BACKLOG_STATUSES,
    CATEGORY_RULES,
    RESOLVED_STATUS,
    STATUS_RULES,
    abbreviate,
    clean_category,
    clean_status,
    clean_text,
    consolidate,
    is_backlog,
    normalise_name,
    repair_mojibake,
    slug,
    strip_accents,
    strip_ws,
    thousands,
)

__all__ = [
    "BACKLOG_STATUSES",
    "CATEGORY_RULES",
    "RESOLVED_STATUS",
    "STATUS_RULES",
    "abbreviate",
    "calendar_columns",
    "clean_category",
    "clean_status",
    "clean_text",
    "consolidate",
    "is_backlog",
    "make_date_or_null",
    "normalise_name",
    "parse_mixed_ts",
    "rainy",
    "repair_mojibake",
    "slug",
    "strip_accents",
    "strip_ws",
    "thousands",
    "weekday_name",
    "weekday_num",
    "whole_days",
    "year_month",
]
