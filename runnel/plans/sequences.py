"""Sequence jobs over ``<base>/sequences.parquet``.

Each ``seq_id`` is one sequence ordered by ``idx``; the ``*_global`` jobs
read the whole table as one sequence ordered by ``(seq_id, idx)`` (string
order is by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import sequences as Q
from runnel.sources.tables import read_table

SEQ = ["seq_id"]
IDX = ["idx"]
TABLE_ORDER = ["seq_id", "idx"]


def _seq(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sequences").select("seq_id", "idx", "value", "family")


def sort_positions(spark, base):
    out = Q.sort_positions(_seq(spark, base), "value", IDX, SEQ)
    return out.select("seq_id", "idx", "value", "new_pos")


def sort_positions_global(spark, base):
    out = Q.sort_positions(_seq(spark, base), "value", TABLE_ORDER, [])
    return out.select("seq_id", "idx", "value", "new_pos")


def three_way_partition(spark, base, pivot: int = 1):
    out = Q.three_way_partition(_seq(spark, base), "value", IDX, SEQ, pivot)
    return out.select("seq_id", "idx", "band", "new_pos")


def three_way_partition_global(spark, base, pivot: int = 1):
    out = Q.three_way_partition(_seq(spark, base), "value", TABLE_ORDER, [], pivot)
    return out.select("seq_id", "idx", "band", "new_pos")


def zeros_to_end(spark, base):
    out = Q.move_to_end(_seq(spark, base), "value", IDX, SEQ, 0)
    return out.select("seq_id", "idx", "value", "new_pos")


def zeros_to_end_global(spark, base):
    out = Q.move_to_end(_seq(spark, base), "value", TABLE_ORDER, [], 0)
    return out.select("seq_id", "idx", "new_pos")


def reverse_in_blocks(spark, base, k: int = 5):
    out = Q.reverse_blocks(_seq(spark, base), k, IDX, SEQ)
    return out.select("seq_id", "idx", "pos", "new_pos")


def reverse_in_blocks_global(spark, base, k: int = 5):
    out = Q.reverse_blocks(_seq(spark, base), k, TABLE_ORDER, [])
    return out.select("seq_id", "idx", "pos", "new_pos")


def kth_smallest(spark, base, k: int = 3):
    return Q.kth_smallest(_seq(spark, base), "value", k, SEQ)


def median_per_sequence(spark, base):
    def ranks(m):
        return F.array(F.struct(F.lit("median").alias("label"), F.ceil(m / 2).alias("k")))

    out = Q.order_statistics(_seq(spark, base), "value", SEQ, ranks)
    return out.select("seq_id", "m", "value")


def kth_smallest_global(spark, base):
    """Smallest, 3rd smallest, lower median and largest non-null value."""

    def ranks(n):
        return F.filter(
            F.array(
                F.struct(F.lit("min").alias("label"), F.lit(1).cast("long").alias("k")),
                F.struct(F.lit("k3").alias("label"), F.lit(3).cast("long").alias("k")),
                F.struct(F.lit("median").alias("label"), F.ceil(n / 2).cast("long").alias("k")),
                F.struct(F.lit("max").alias("label"), n.alias("k")),
            ),
            lambda r: r["k"] <= n,
        )

    out = Q.order_statistics(_seq(spark, base), "value", [], ranks)
    return out.select("label", "k", "value")


def largest_sum_run(spark, base):
    return Q.best_run(_seq(spark, base), "value", IDX, SEQ).select(
        "seq_id", "total", "start_pos", "end_pos"
    )


def largest_sum_run_global(spark, base):
    return Q.best_run(_seq(spark, base), "value", TABLE_ORDER, []).select(
        "total", "start_pos", "end_pos"
    )


def leaders(spark, base):
    return Q.leaders(_seq(spark, base), "value", IDX, SEQ).select("seq_id", "idx", "pos", "value")


def leaders_global(spark, base):
    return Q.leaders(_seq(spark, base), "value", TABLE_ORDER, []).select(
        "seq_id", "idx", "pos", "value"
    )


def balance_points(spark, base):
    return Q.balance_points(_seq(spark, base), "value", IDX, SEQ).select("seq_id", "idx", "pos")


def balance_points_global(spark, base):
    return Q.balance_points(_seq(spark, base), "value", TABLE_ORDER, []).select(
        "seq_id", "idx", "pos"
    )


def approx_value_quantiles(spark, base, qs=(0.25, 0.5, 0.75), accuracy: int = 10000):
    """Approximate quartiles per family (Greenwald-Khanna summaries merged
    across partitions; rank error about n / accuracy)."""
    s = _seq(spark, base).filter(F.col("value").isNotNull())
    agg = s.groupBy("family").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("family", F.posexplode("_v").alias("_i", "value"), "n").select(
        "family",
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("long"),
        "n",
    )
