"""Incremental load of export files as they land in a folder (Structured Streaming).

The landing folder receives export files as Parquet files of lines ``(file_name, line_no,
line)``, one export file never split across two landed files.  The file source hands whole
landed files to each micro-batch, so every export file meets its own header inside the
batch, and the batch is parsed with the same plan as the batch load.

Exactly once without deleting anything: micro-batch ``n`` is written to
``batch_id=n/attempt=<run id>`` and only counts once its ``_SUCCESS`` marker exists.  A
restart replays the last unfinished batch with the same files (the source's offset log
fixes them), writing a new attempt; readers take the newest complete attempt per batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civitas.session import run_id, work_path
from civitas.sources.exports import EXPORT_LINES_SCHEMA, PARSED_SCHEMA, parse_export_lines

log = logging.getLogger(__name__)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` to ``output_dir``; progress lives in
    ``checkpoint_dir`` (default: under the shared checkpoint folder)."""
    checkpoint_dir = checkpoint_dir or work_path(spark, "streams", "export_ingest")
    lines = (
        spark.readStream.schema(EXPORT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{output_dir.rstrip('/')}/batch_id={batch_id}/attempt={run_id()}"
        parse_export_lines(batch).write.mode("errorifexists").parquet(target)
        log.info("export batch %d written to %s", batch_id, target)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def committed_attempts(spark: SparkSession, output_dir: str) -> list[str]:
    """The newest complete attempt folder of every batch written so far."""
    fs, jvm = _fs(spark, output_dir)
    root = jvm.org.apache.hadoop.fs.Path(output_dir)
    if not fs.exists(root):
        return []
    chosen = []
    for batch in fs.listStatus(root):
        if not batch.isDirectory() or not batch.getPath().getName().startswith("batch_id="):
            continue
        attempts = sorted((a.getPath().toString() for a in fs.listStatus(batch.getPath()) if a.isDirectory()), reverse=True)
        for attempt in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt + "/_SUCCESS")):
                chosen.append(attempt)
                break
    return sorted(chosen)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every parsed export row ingested so far, each data line once."""
    paths = committed_attempts(spark, output_dir)
    if not paths:
        return spark.createDataFrame([], PARSED_SCHEMA)
    return spark.read.schema(PARSED_SCHEMA).parquet(*paths)
