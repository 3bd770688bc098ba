"""Jobs over the history of tickets that carry an id: one row per version that a weekly delivery brought.

Versions equal in ticket and delivery day are copies. Every job first reduces or orders the versions by
ticket, so one shuffle on the ticket id serves it, and all later steps run on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions import dates as D
from civitas.functions import text as X
from civitas.operators.relational import pct
from civitas.session import checkpoint_root
from civitas.sources.tables import read_table

VERSIONS_TABLE = "ticket_versions"


def latest_state_of(versions: DataFrame) -> DataFrame:
    """Each ticket as its latest delivery has it, cleaned, with the number of deliveries that held it."""
    raw = ["data_demanda", "data_ult_situacao", "bairro", "gruposervico_descricao", "situacao"]
    latest = versions.groupBy("ticket_id").agg(
        F.max(F.struct("exported_on", *raw)).alias("_last"), F.count_distinct("exported_on").alias("versions")
    )
    stripped = latest.select(
        "ticket_id", "versions", "_last.*", X.strip_ws("_last.data_demanda").alias("_dd"), X.strip_ws("_last.data_ult_situacao").alias("_du")
    )
    return stripped.select(
        "ticket_id",
        "exported_on",
        D.parse_stripped_ts("_dd").alias("demand_ts"),
        D.parse_stripped_ts("_du").alias("last_status_ts"),
        X.clean_text("bairro").alias("area"),
        X.clean_category("gruposervico_descricao").alias("category"),
        X.clean_status("situacao").alias("status"),
        "versions",
    )


def overdue_of(state: DataFrame, q: float = 0.9) -> DataFrame:
    """Open tickets that have waited longer than the ``q`` quantile of their category's times to resolution.

    ``state`` is the latest state of all tickets; waiting ends with the latest delivery.
    """
    resolved = state.where(F.col("status") == X.RESOLVED_STATUS).select("category", D.whole_days("last_status_ts", "demand_ts").alias("days"))
    limits = resolved.where("category IS NOT NULL AND days IS NOT NULL").groupBy("category").agg(F.percentile("days", F.lit(q)).alias("limit_days"))
    until = state.select(F.max("exported_on").cast("timestamp")).scalar()
    waiting = state.where(X.is_backlog("status") & F.col("demand_ts").isNotNull()).withColumn("_until", until)
    return (
        waiting.withColumn("waiting_days", D.whole_days("_until", "demand_ts")).join(limits, "category")
        .where(F.col("waiting_days") > F.col("limit_days"))
        .select("ticket_id", "area", "category", "status", "waiting_days", "limit_days")
    )


def status_flow_of(versions: DataFrame) -> DataFrame:
    """How often tickets pass from one status to the next, and the days they stay before.

    The last stay of a ticket has no next status and lasts until the latest delivery.
    """
    by_day = Window.partitionBy("ticket_id").orderBy("exported_on")
    known = versions.groupBy("ticket_id", "exported_on").agg(F.max("situacao").alias("situacao"))
    known = known.select("ticket_id", "exported_on", X.clean_status("situacao").alias("from_status")).where("from_status IS NOT NULL")
    stays = known.withColumn("_before", F.lag("from_status").over(by_day)).where(~F.col("_before").eqNullSafe(F.col("from_status")))
    end = F.coalesce(F.lead("exported_on").over(by_day), versions.select(F.max("exported_on")).scalar())
    stays = stays.select("ticket_id", "from_status", F.lead("from_status").over(by_day).alias("to_status"), F.datediff(end, "exported_on").alias("_days"))
    return stays.groupBy("from_status", "to_status").agg(
        F.count("*").alias("stays"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.avg("_days").alias("mean_days"),
        F.median("_days").alias("median_days"),
    )


def backlog_history_of(versions: DataFrame) -> DataFrame:
    """Tickets and backlog of each area after every delivery.

    A version adds its ticket to an area and the next one takes it away again; summed by day, these changes
    give the state after each delivery.
    """
    by_day = Window.partitionBy("ticket_id").orderBy("exported_on")
    states = versions.groupBy("ticket_id", "exported_on").agg(F.max(F.struct("bairro", "situacao")).alias("_v")).select(
        "ticket_id", "exported_on", X.clean_text("_v.bairro").alias("area"),
        F.coalesce(X.is_backlog(X.clean_status("_v.situacao")), F.lit(False)).cast("int").alias("_waits"),
    )
    steps = states.withColumn("_next", F.lead("exported_on").over(by_day)).where("area IS NOT NULL").select(
        "area", "_waits", F.explode(F.array(F.struct(F.col("exported_on").alias("day"), F.lit(1).alias("step")), F.struct(F.col("_next").alias("day"), F.lit(-1).alias("step")))).alias("_s")
    )
    changes = steps.where("_s.day IS NOT NULL").groupBy("area", F.col("_s.day").alias("day")).agg(
        F.sum("_s.step").alias("tickets"), F.sum(F.col("_s.step") * F.col("_waits")).alias("backlog")
    )
    # From here on there is a row per area and delivery at most.
    area = Window.partitionBy("area").orderBy("day")
    days = versions.select(F.collect_set("exported_on")).scalar()
    held = changes.select(
        "area", "day", F.lead("day").over(area).alias("_until"), F.sum("tickets").over(area).alias("tickets"), F.sum("backlog").over(area).alias("backlog")
    ).withColumn("_days", days)
    lasting = F.filter("_days", lambda d: (d >= F.col("day")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return held.where("tickets > 0").select(F.explode(lasting).alias("exported_on"), "area", "tickets", "backlog", pct("backlog", "tickets").alias("backlog_pct"))


def latest_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_state_of(read_table(spark, data_dir, VERSIONS_TABLE))


def overdue_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return overdue_of(latest_ticket_state(spark, data_dir).checkpoint())


def status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_flow_of(read_table(spark, data_dir, VERSIONS_TABLE))


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_history_of(read_table(spark, data_dir, VERSIONS_TABLE))
