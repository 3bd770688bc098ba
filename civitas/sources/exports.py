"""The yearly export CSV files: ';'-separated, Latin-1, one header per file.

Files disagree on column order and on which columns they carry, so every file is parsed
with its own header and columns are matched by name.  Lines with more fields than their
header are dropped and lines with fewer are null-padded, as the batch load always did.

The parser works on lines, one row per text line with its file name and line number,
so a folder of any size is parsed by all executors at once: fields are split by one
regular expression per line, and each line meets its file's header through a join.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

log = logging.getLogger(__name__)

# Columns of a ticket, as spelled in the export headers, and their output names.
EXPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("DATA_DEMANDA", "data_demanda"),
    ("DATA_ULT_SITUACAO", "data_ult_situacao"),
    ("BAIRRO", "bairro"),
    ("GRUPOSERVICO_DESCRICAO", "gruposervico_descricao"),
    ("SERVICO_DESCRICAO", "servico_descricao"),
    ("LOGRADOURO", "logradouro"),
    ("SITUACAO", "situacao"),
    ("LATITUDE", "latitude"),
    ("LONGITUDE", "longitude"),
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.BinaryType()),
    ]
)

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for _, name in EXPORT_COLUMNS]
)

# One field followed by its separator: a double-quoted field (which may hold ';' and
# doubled quotes) or a run of anything but ';'.  Possessive quantifiers keep long fields
# from recursing in the regex engine.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'

_BOM_LATIN1 = "ï»¿"


def split_fields(text: Column) -> Column:
    """Split one CSV line into its fields, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(text, F.lit(";")), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _header_names(fields: Column) -> Column:
    return F.transform(
        fields,
        lambda f: F.upper(F.btrim(F.regexp_replace(f, "^(?:" + _BOM_LATIN1 + "|\ufeff)", ""), F.lit(" \r"))),
    )


def decoded_by_file(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``text``: UTF-8 where all lines of the file are valid UTF-8, otherwise Latin-1."""
    as_text = F.col("line").cast("string")
    files = lines.groupBy("file_name").agg(F.bool_and(F.is_valid_utf8(as_text)).alias("_utf8"))
    return lines.join(files, "file_name").withColumn("text", F.when(F.col("_utf8"), as_text).otherwise(F.decode("line", "ISO-8859-1"))).drop("_utf8")


def parse_export_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Parse export lines ``(file_name, line_no, line)`` into one text row per kept data line.

    Line 1 of each file is its header.  A data line is kept when it is not empty and has no
    more fields than its header; missing trailing fields and empty fields are null; values
    are otherwise kept exactly as written.  Lines that carry their ``text`` are not decoded again.
    """
    decoded = lines.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.length("line").alias("_bytes"),
        split_fields(F.col("text") if "text" in lines.columns else F.decode(F.col("line"), encoding)).alias("_fields"),
    )
    headers = decoded.where(F.col("line_no") == 1).select(
        "file_name", _header_names(F.col("_fields")).alias("_header")
    )
    data = decoded.where((F.col("line_no") > 1) & (F.col("_bytes") > 0))
    joined = data.join(headers, "file_name").where(F.size("_fields") <= F.size("_header"))
    out = [F.col("file_name"), F.col("line_no")]
    for header_name, name in EXPORT_COLUMNS:
        pos = F.array_position(F.col("_header"), F.lit(header_name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        out.append(F.nullif(value, F.lit("")).alias(name))
    return joined.select(*out)


def export_headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a header line."""
    return lines.where(F.col("line_no") == 1).select("file_name").distinct()


def ingest_counts(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Kept data rows per file (0 allowed) plus a total row with a null file name."""
    parsed = parse_export_lines(lines) if parsed is None else parsed
    counts = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    per_file = export_headers(lines).join(counts, "file_name", "left").select(
        "file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    return per_file.rollup("file_name").agg(F.sum("rows").cast("bigint").alias("rows"))


def check_loadable(lines: DataFrame) -> None:
    """Log files that have no header line and fail when no file has one."""
    headers = lines.groupBy("file_name").agg(F.max((F.col("line_no") == 1).cast("int")).alias("has_header"))
    if not headers.where("has_header = 1").limit(1).count():
        raise ValueError("no export file could be loaded: none has a header line")
    for row in headers.where("has_header = 0").orderBy("file_name").toLocalIterator():
        log.warning("skipped export file without a header line: %s", row["file_name"])


def readable_files(spark: SparkSession, path: str, suffix: str = ".csv") -> list[str]:
    """The files directly in a folder that can be opened, by name; others are logged and left out.

    Fails when no file is left.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(folder):
        file = status.getPath()
        if not file.getName().lower().endswith(suffix):
            continue
        try:
            stream = fs.open(file)
            try:
                stream.read()
            finally:
                stream.close()
        except Py4JJavaError as err:
            log.warning("skipped unreadable export file %s: %s", file, err.java_exception.getMessage())
        else:
            found.append(file.toString())
    if not found:
        raise ValueError(f"no export file could be read in {path}")
    return sorted(found)


def raw_lines(files: DataFrame) -> DataFrame:
    """Text file rows (``value``, with the reader's metadata) as lines whose numbers are still open."""
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").cast("binary").alias("line"))


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files of a folder as lines ``(file_name, line_no, line)``.

    Only a line feed ends a line, and its bytes stay as they are.  Line numbers are exact: each split of a file
    counts its lines, and the counts of the earlier splits of the same file give its offset.  A file that can't be
    opened is logged and left out; one that breaks later fails the job, so no line is lost unseen.
    """
    files = spark.read.text(readable_files(spark, path), lineSep="\n")
    return lines_with_numbers(raw_lines(files).withColumn("_mid", F.monotonically_increasing_id()))


def lines_with_numbers(raw: DataFrame) -> DataFrame:
    """Turn ``(file_name, _block, _mid, line)`` rows into exact per-file line numbers."""
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
