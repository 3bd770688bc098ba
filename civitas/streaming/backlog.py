"""The backlog of each area, kept up to date while export CSV files arrive in a folder (Structured Streaming).

Every file is parsed whole with its own header and cleaned like the batch load.  A micro-batch leaves one small table of
counts per area; the present backlog is their sum.  So late files with old tickets simply add to it, the order of
arrival doesn't matter, and a replayed batch replaces its own counts instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.plans.cleaning import bottleneck_rows
from civitas.plans.ingest import as_raw_tickets
from civitas.session import run_id, work_path
from civitas.sources.exports import lines_with_numbers, parse_export_lines, raw_lines
from civitas.streaming.ingest import committed_attempts

COUNTS = "area string, tickets long, backlog long"


def area_counts(lines: DataFrame) -> DataFrame:
    """Tickets and unresolved tickets per area in whole export files given as lines."""
    rows = bottleneck_rows(as_raw_tickets(parse_export_lines(lines)))
    return rows.groupBy("area").agg(F.count("*").alias("tickets"), F.sum("bottleneck").alias("backlog"))


def start_backlog(spark: SparkSession, folder: str, output_dir: str, checkpoint_dir: str | None = None,
                  max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start counting the CSV files of ``folder`` into ``output_dir``.

    Progress lives in ``checkpoint_dir`` (default: under the shared checkpoint folder), so a restart goes on where the last run
    stopped and counts each file once.  ``available_now`` stops when all present files are counted.
    """
    checkpoint_dir = checkpoint_dir or work_path(spark, "streams", "backlog")
    files = spark.readStream.option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", max_files_per_trigger).text(folder, lineSep="\n")

    def count(batch: DataFrame, batch_id: int) -> None:
        lines = lines_with_numbers(batch.withColumn("_mid", F.monotonically_increasing_id()))
        area_counts(lines).write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}/attempt={run_id()}")

    writer = raw_lines(files).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_backlog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Tickets, backlog and its share in percent of each area, over all files counted so far."""
    paths = committed_attempts(spark, output_dir)
    counts = spark.read.schema(COUNTS).parquet(*paths) if paths else spark.createDataFrame([], COUNTS)
    totals = counts.groupBy("area").agg(F.sum("tickets").alias("tickets"), F.sum("backlog").alias("backlog"))
    return totals.withColumn("backlog_pct", F.col("backlog") / F.col("tickets") * 100)
