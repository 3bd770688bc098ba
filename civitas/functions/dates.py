"""Date parsing and calendar parts as column expressions.

Opening and last-status dates arrive as text in several spellings.  Each accepted shape is
recognised by an anchored pattern first and only then parsed, so near-misses ('2024-01',
'N/D', '00/00/0000', 30 February) become null instead of being guessed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions.text import strip_ws

# Accepted spellings: yyyy-MM-dd with optional ' HH:mm', ':ss' and a 1-9 digit fraction ('T'
# may replace the space); yyyyMMdd; a bare year (1 January 00:00); a/b/yyyy with optional
# ' HH:mm', month-first when a <= 12, else day-first.  Each is recognised by its shape.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
ISO_T_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
COMPACT_SHAPE = r"^\d{8}$"
YEAR_SHAPE = r"^\d{4}$"
SLASH_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}( \d{2}:\d{2})?$"

# Months of the rainy season used as a model feature.
RAINY_MONTHS: tuple[int, ...] = (4, 5, 6, 7, 8)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stripped_ts(s: Column | str) -> Column:
    """Parse a date text that is already stripped; unknown spellings and impossible dates
    (30 February, month 31, hour 24) give null.

    The shape is recognised first; every shape is then rewritten as 'yyyy-MM-dd HH:mm...'
    and read by Spark's own timestamp cast, which validates the calendar without building a
    formatter or raising per failed value.
    """
    text = _col(s)
    # Cut at the slashes without a pattern: 'a/b/yyyy' or 'a/b/yyyy HH:mm'.
    a = F.substring_index(text, "/", 1)
    b = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year_time = F.substring_index(text, "/", -1)
    month_day = F.when(a.try_cast("int") <= 12, F.concat(F.lpad(a, 2, "0"), F.lit("-"), F.lpad(b, 2, "0"))).otherwise(
        F.concat(F.lpad(b, 2, "0"), F.lit("-"), F.lpad(a, 2, "0"))
    )
    slash_iso = F.concat(F.substring(year_time, 1, 4), F.lit("-"), month_day, F.substring(year_time, 5, 6))
    compact_iso = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2))
    return (
        F.when(text.rlike(ISO_SHAPE) | text.rlike(ISO_T_SHAPE), text.try_cast("timestamp"))
        .when(text.rlike(COMPACT_SHAPE), compact_iso.try_cast("timestamp"))
        .when(text.rlike(YEAR_SHAPE), F.concat(text, F.lit("-01-01")).try_cast("timestamp"))
        .when(text.rlike(SLASH_SHAPE), slash_iso.try_cast("timestamp"))
    )


def parse_mixed_ts(c: Column | str) -> Column:
    """Strip and parse a date text written in one of the export spellings.

    In wide projections prefer stripping in one ``select`` and calling ``parse_stripped_ts``
    on the result in the next, so the stripped text is computed once per row.
    """
    return parse_stripped_ts(strip_ws(c))


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored (23:00 -> 01:00 next day is 0, -22 h is -1)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def weekday_num(ts: Column | str) -> Column:
    """Day of week, Monday = 0 .. Sunday = 6."""
    return F.weekday(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """English day name ('Monday' ...)."""
    return F.date_format(_col(ts), "EEEE")


def year_month(ts: Column | str) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def rainy(month: Column | str, months: Iterable[int] = RAINY_MONTHS) -> Column:
    """1 when the month is in the rainy season, else 0."""
    return _col(month).isin(list(months)).cast("int")


def calendar_columns(ts: Column | str, rainy_months: Iterable[int] = RAINY_MONTHS) -> dict[str, Column]:
    """The calendar features of the models, by name."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_month": F.dayofmonth(t),
        "weekday_num": weekday_num(t),
        "quarter": F.quarter(t),
        "iso_week": F.weekofyear(t),
        "rainy": rainy(F.month(t), rainy_months),
    }


def make_date_or_null(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from its parts; impossible dates (31 April, month 13) give null."""
    return F.try_make_timestamp(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)).cast("date")
