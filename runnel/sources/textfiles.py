"""Landed text files: reading lines with their line numbers, writing counts.

``read_lines`` numbers the lines of every file without a window over the
file, so one very large file is still read by many tasks: each file split
(``_metadata.file_block_start``) numbers its lines locally from
``monotonically_increasing_id`` (consecutive within a split), and a small
per-split summary carries the line counts of the earlier splits of the same
file.  Lines are separated by line feeds only; a carriage return stays in
its line, and empty lines are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path`` (recursively):
    ``file_name`` (the path as stored), ``line_no`` (1-based), ``value``."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_carry", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    joined = raw.join(splits.drop("_lines"), on=["_path", "_block"])
    return joined.select(
        F.col("_path").alias("file_name"),
        (F.col("_carry") + F.col("_id") - F.col("_first_id") + 1).cast("int").alias("line_no"),
        "value",
    )


def relative_name(path_col: str, root: str):
    """``path_col`` with the ``root`` folder prefix removed, giving the name a
    file was landed under.  A ``file:`` scheme is ignored on both sides."""
    root_plain = re.sub(r"^file:(//)?", "", root).rstrip("/")
    stripped = F.regexp_replace(F.col(path_col), r"^file:(//)?", "")
    return F.when(
        F.startswith(stripped, F.lit(root_plain + "/")),
        F.substring(stripped, len(root_plain) + 2, 1 << 30),
    ).otherwise(F.col(path_col))


def format_counts(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """One ``line`` per pair: ``('token', n)``, the token verbatim."""
    return counts.select(
        F.concat(F.lit("('"), F.col(word), F.lit("', "), F.col(count).cast("string"), F.lit(")")).alias(
            "line"
        )
    )


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``('token', n)`` lines as text part files; fails if ``path`` exists."""
    format_counts(counts).write.mode("errorifexists").text(path)
