"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, personal data is replaced, sources are mixed
by weight, and what is left is packed. Each stage is written to the shared checkpoint folder and read again, so a lost
executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import mixing, packing, simhash, surrogates, toxicity
from civitas.llm.common import documents
from civitas.session import run_id, work_path


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic, by the labels of the data folder."""
    return toxicity.without_toxic(docs, documents(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data; their key is random and not kept."""
    return counted(surrogates.replace_personal_data(docs, surrogates.fresh_key()))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of the sources; a document that is taken twice has two rows."""
    return counted(mixing.mixed_texts(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 4096 tokens, with their ids."""
    return packing.pack_texts(docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs, folder = documents(spark, data_dir), work_path(spark, "corpus", run_id())
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
