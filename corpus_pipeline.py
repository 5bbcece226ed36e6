"""From raw documents to packed training sequences.

Each stage works on what the one before it kept.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.llm import decontamination, language_id, near_duplicates, packing, secret_scan
from runnel.sources.tables import read_table, scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in one of the languages that their labels name."""
    return language_id.drop_unidentified(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without secrets that look live."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of each piece of a document in the training sequences."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents at ``base``.  What each returns is
    stored, and read again by the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
