"""Power-pair jobs over ``<base>/pair_left.parquet`` (x) and
``<base>/pair_right.parquet`` (y)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.pairs import count_power_pairs
from runnel.sources.tables import read_table, scratch_path


def _usable(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & (F.col(col) >= 0))


def negative_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of either side with a negative value: ``side, case_id, value``."""
    left = read_table(spark, base, "pair_left").filter(F.col("x") < 0)
    right = read_table(spark, base, "pair_right").filter(F.col("y") < 0)
    return left.select(F.lit("left").alias("side"), "case_id", F.col("x").alias("value")).unionByName(
        right.select(F.lit("right").alias("side"), "case_id", F.col("y").alias("value"))
    )


def run_power_pairs_job(spark: SparkSession, base: str, quarantine_path: str) -> DataFrame:
    """Pairs per case_id (every case present in either table, 0 when a side
    is empty); negative rows are written to ``quarantine_path``."""
    negative_rows(spark, base).write.mode("errorifexists").parquet(quarantine_path)
    left = read_table(spark, base, "pair_left")
    right = read_table(spark, base, "pair_right")
    counts = count_power_pairs(_usable(left, "x"), _usable(right, "y"), "x", "y", ["case_id"])
    cases = left.select("case_id").unionByName(right.select("case_id")).distinct()
    return cases.join(counts, "case_id", "left").select(
        "case_id", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")
    )


def power_pairs_count(spark: SparkSession, base: str) -> DataFrame:
    return run_power_pairs_job(spark, base, scratch_path(spark, "pairs-quarantine"))


def power_pairs_global(spark: SparkSession, base: str) -> DataFrame:
    left = _usable(read_table(spark, base, "pair_left"), "x")
    right = _usable(read_table(spark, base, "pair_right"), "y")
    return count_power_pairs(left, right, "x", "y", [])
