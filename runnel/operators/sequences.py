"""Ordered-sequence analytics over tables with one row per element.

A sequence is the rows of one key (``keys``, e.g. ``["seq_id"]``) read in
``order_by`` order; ``keys=[]`` reads the whole table as one sequence.  Every
operator runs on :mod:`runnel.operators.ordered`'s bucketed scans, so neither
a huge key nor the whole table lands in one task.

Positions: ``pos`` is the 1-based rank of a row in its sequence counting every
row.  Operators that skip null values assign ``pos`` first and then drop
nulls, so the remaining rows keep their positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators import ordered as O


def _asc(cols):
    return [F.col(c).asc() for c in cols]


def positions(
    df: DataFrame, keys: Sequence[str], order: Sequence, buckets: int | None = None
) -> DataFrame:
    """``df`` plus ``pos`` (1-based rank in ``order`` within ``keys``) and ``n``."""
    return O.prefix_scan(df, keys, order, buckets=buckets)


def leaders(
    df: DataFrame, value: str, order_by: Sequence[str], keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Rows whose non-null value is >= every later non-null value of the
    sequence; ties are kept and the last non-null row always leads."""
    keys = list(keys)
    order = _asc(order_by)
    db = O.range_bucketed(df, keys, order, buckets)
    pos = O.prefix_scan(df, keys, order, bucketed=db)
    scanned = O.suffix_max_after(pos, keys, list(order_by), value)
    v = F.col(value)
    keep = v.isNotNull() & (F.col("max_after").isNull() | (v >= F.col("max_after")))
    return scanned.filter(keep)


def balance_points(
    df: DataFrame, value: str, order_by: Sequence[str], keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Non-null rows where the sum of non-null values before equals the sum
    after (an empty side sums to 0).  Sums are exact decimals."""
    keys = list(keys)
    scanned = O.prefix_scan(df, keys, _asc(order_by), sums=[value], buckets=buckets)
    v = F.col(value).cast("decimal(38,0)")
    cum, tot = F.col(f"cum_{value}"), F.col(f"tot_{value}")
    return scanned.filter(F.col(value).isNotNull() & ((cum - v) == (tot - cum)))


def best_run(
    df: DataFrame, value: str, order_by: Sequence[str], keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Per sequence, the contiguous run of non-null rows with the largest
    sum: ``keys, total, start_pos, end_pos``; ties go to the earliest start,
    then the earliest end.  An all-negative sequence gives its largest
    element."""
    keys = list(keys)
    order = _asc(order_by)
    db = O.range_bucketed(df, keys, order, buckets)
    scanned = O.prefix_scan(df, keys, order, sums=[value], bucketed=db)
    return O.best_run(scanned, keys, order, value)


def kth_smallest(df: DataFrame, value: str, k: int, keys: Sequence[str]) -> DataFrame:
    """Exact k-th smallest non-null value per key, duplicates counted; keys
    with fewer than k values give no row.

    Meant for small k: the rank filter becomes a per-partition group limit
    that keeps at most k rows per key before the shuffle, so even a huge key
    moves only k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    ranked = df.filter(F.col(value).isNotNull()).withColumn("_r", F.row_number().over(w))
    return ranked.filter(F.col("_r") <= k).filter(F.col("_r") == k).select(*keys, value)


def value_histogram(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Per ``(keys, value)`` the number of non-null occurrences ``cnt``."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def order_statistics(
    df: DataFrame, value: str, keys: Sequence[str], ranks, buckets: int | None = None
) -> DataFrame:
    """Exact order statistics per key for any rank.

    ``ranks(m)`` maps the key's non-null count ``m`` (a Column) to an array
    of ``struct(label, k)``.  Values are first reduced to a histogram (a
    partial aggregate), whose cumulative counts in value order come from a
    bucketed scan; the k-th value is the one whose count range holds k.
    Returns ``keys, label, k, value, m``.
    """
    keys = list(keys)
    hist = value_histogram(df, value, keys)
    scanned = O.prefix_scan(hist, keys, [F.col(value).asc()], sums=["cnt"], buckets=buckets)
    m = F.col("tot_cnt").cast("long")
    with_ranks = scanned.select(
        *keys, value, "cnt", F.col("cum_cnt").cast("long").alias("_cum"), m.alias("m"),
        F.explode(ranks(m)).alias("_rk"),
    )
    hit = (F.col("_cum") - F.col("cnt") < F.col("_rk.k")) & (F.col("_rk.k") <= F.col("_cum"))
    return with_ranks.filter(hit).select(
        *keys, F.col("_rk.label").alias("label"), F.col("_rk.k").cast("long").alias("k"), value, "m"
    )


def sort_positions(
    df: DataFrame, value: str, order_by: Sequence[str], keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Stable ascending sort position ``new_pos`` of every row, nulls last,
    ties in ``order_by`` order."""
    order = [F.col(value).asc_nulls_last(), *_asc(order_by)]
    return positions(df, keys, order, buckets).withColumnRenamed("pos", "new_pos")


def three_way_partition(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    keys: Sequence[str],
    pivot: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """``band`` (0 below, 1 equal, 2 above the pivot, 3 null) and ``new_pos``
    ordering rows by band, then ``order_by``."""
    v = F.col(value)
    band = (
        F.when(v.isNull(), 3).when(v < pivot, 0).when(v == pivot, 1).otherwise(2).cast("int")
    )
    banded = df.withColumn("band", band)
    order = [F.col("band").asc(), *_asc(order_by)]
    return positions(banded, keys, order, buckets).withColumnRenamed("pos", "new_pos")


def move_to_end(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    keys: Sequence[str],
    sentinel: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """``new_pos`` putting rows equal to ``sentinel`` last; both groups keep
    ``order_by`` order.  Null is not the sentinel."""
    flag = F.coalesce(F.col(value) == sentinel, F.lit(False)).cast("int")
    flagged = df.withColumn("_is_sentinel", flag)
    order = [F.col("_is_sentinel").asc(), *_asc(order_by)]
    return (
        positions(flagged, keys, order, buckets)
        .withColumnRenamed("pos", "new_pos")
        .drop("_is_sentinel")
    )


def reverse_blocks(
    df: DataFrame, k: int, order_by: Sequence[str], keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """``pos`` and ``new_pos`` reversing every block of ``k`` consecutive
    rows, the short last block included."""
    if k < 1:
        raise ValueError("k must be at least 1")
    scanned = positions(df, keys, _asc(order_by), buckets)
    pos, n = F.col("pos"), F.col("n")
    start = F.floor((pos - 1) / k) * k  # rows before the block
    size = F.least(F.lit(k), n - start)
    return scanned.withColumn("new_pos", (2 * start + size + 1 - pos).cast("long"))
