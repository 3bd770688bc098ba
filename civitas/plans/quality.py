"""Defects of the export files, and the rows that they make unfit for training."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import dates as D
from civitas.functions import text as X
from civitas.plans import cleaning as C
from civitas.session import work_path
from civitas.sources import tables

log = logging.getLogger(__name__)

# A split of a compressed export table holds millions of rows; its share of distinct rows is counted in so many parts.
PARTS_PER_SPLIT = 8


def unfit_reasons(opened: str) -> dict[str, Column]:
    """Why a raw row can't be trained on; ``opened`` is its parsed opening date."""
    return {
        "no_demand_date": F.col(opened).isNull(),
        "no_area": F.col("bairro").isNull(),
        "no_category": F.col("gruposervico_descricao").isNull(),
        "no_status": F.col("situacao").isNull(),
    }


def with_dates(raw: DataFrame) -> DataFrame:
    stripped = raw.withColumns({"_dd": X.strip_ws("data_demanda"), "_du": X.strip_ws("data_ult_situacao")})
    return stripped.withColumns({"_opened": D.parse_stripped_ts("_dd"), "_ended": D.parse_stripped_ts("_du")}).drop("_dd", "_du")


def defects_per_file(raw: DataFrame, years: tuple[int, int] = C.DASHBOARD_YEARS) -> DataFrame:
    """One row per export file: its rows and how many show each defect; a row may show several.

    ``copies`` are rows beyond the first of each set of equal rows, ``usable`` those that the bottleneck training set keeps.
    Equal rows are counted first, so each is parsed once.  They are dealt out by their values before that: whole rows are long keys,
    and counting a full input split of them at once would need gigabytes in one task.
    """
    dealt = raw.repartition(PARTS_PER_SPLIT * raw.rdd.getNumPartitions(), *raw.columns)
    distinct = with_dates(dealt.groupBy(*raw.columns).agg(F.count("*").alias("_rows")))
    reasons = unfit_reasons("_opened")
    unfit = F.lit(False)
    for reason in reasons.values():
        unfit = unfit | reason
    defects = reasons | {
        "outside_years": ~F.year("_opened").between(*years),
        "ends_before_start": F.col("_ended") < F.col("_opened"),
        "no_location": F.col("latitude").isNull() | F.col("longitude").isNull(),
    }

    def rows(where: Column) -> Column:
        return F.sum(F.when(where, F.col("_rows")).otherwise(0))

    counted = [rows(where).alias(name) for name, where in defects.items()]
    return distinct.groupBy("source_file").agg(
        F.sum("_rows").alias("rows"), *counted, (F.sum("_rows") - F.count("*")).alias("copies"), rows(~unfit).alias("usable")
    )


def unfit_rows(raw: DataFrame) -> DataFrame:
    """The rows that no training set can use, as they came, with all ``reasons``."""
    named = F.array_compact(F.array(*[F.when(where, name) for name, where in unfit_reasons("_opened").items()]))
    return with_dates(raw).withColumn("reasons", named).where(F.size("reasons") > 0).drop("_opened", "_ended")


def report_export_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Defects per export file; the rows unfit for training are written apart with their reasons."""
    raw = C.read_raw(spark, data_dir)
    target = f"{out_dir.rstrip('/')}/unfit_rows" if out_dir else work_path(spark, "unfit_rows")
    log.info("rows unfit for training written to %s", tables.write_version(unfit_rows(raw), target))
    return defects_per_file(raw)
