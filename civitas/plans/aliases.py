"""The eight model features from tables that name their columns differently.

Which columns a table has is known when the plan is made, so each feature is resolved then: a known name first, else
derived from the opening date, else from the month. What can't be derived stays null; nothing is made up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import dates as D
from civitas.functions import text as X
from civitas.plans import cleaning as C
from civitas.plans.models import REQUESTS_TABLE, read_requests

#: Names under which tables are known to carry each feature.
ALIASES = {
    "area": ("bairro", "bairros"),
    "category": ("servico", "nome_servico", "tipo_servico", "gruposervico_descricao", "categoria"),
    "month": ("mes", "mes_abertura"),
    "day_of_month": ("dia", "dia_mes"),
    "quarter": ("trimestre",),
    "weekday_num": ("dia_semana",),
    "iso_week": ("semana_ano",),
    "rainy": ("temporada_chuva", "chuva"),
}
OPENING_DATE = "data_demanda"
RAINY_MONTHS = (4, 5, 6, 7)


def resolved_features(df: DataFrame) -> DataFrame:
    """The features of ``ALIASES`` for every row of ``df``; values found are kept as given, impossible ones too."""
    found = {name: next((F.col(f"`{c}`") for c in df.columns if c.lower() in names), None) for name, names in ALIASES.items()}
    if OPENING_DATE in [c.lower() for c in df.columns]:
        df = df.withColumn("_stripped", X.strip_ws(OPENING_DATE)).withColumn("_opened", D.parse_stripped_ts("_stripped"))
        derived = D.calendar_columns("_opened", RAINY_MONTHS)
    else:
        month = F.lit(None) if found["month"] is None else found["month"]
        derived = {"quarter": F.floor((month.cast("int") - 1) / 3) + 1}
    month = found["month"] if found["month"] is not None else derived.get("month", F.lit(None))
    derived["rainy"] = D.rainy(month.cast("int"), RAINY_MONTHS)

    def feature(name: str) -> Column:
        column = found[name] if found[name] is not None else derived.get(name, F.lit(None))
        return column.cast("string" if name in ("area", "category") else "int").alias(name)

    return df.select(*[feature(name) for name in ALIASES])


def features_of_both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features of all tickets and all scoring requests, one below the other."""
    tables = {C.RAW_TABLE: C.read_raw(spark, data_dir), REQUESTS_TABLE: read_requests(spark, data_dir)}
    parts = [resolved_features(df).select(F.lit(name).alias("source"), "*") for name, df in tables.items()]
    return parts[0].unionByName(parts[1])
