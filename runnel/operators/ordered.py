"""Two-level prefix scans over an ordered table, distributed and skew-safe.

A window over a whole table (or over one very large key) runs in a single
task.  Instead, rows are range-partitioned on ``(keys, order)`` into buckets
that are contiguous ranges of that order (Blelloch, "Prefix Sums and Their
Applications", 1990):

1. ``repartitionByRange`` assigns each row the id of its range partition.
   The bucketed rows are checkpointed, so the sampled range bounds are
   fixed once - every later branch sees the same buckets - and lineage is
   cut for recovery.
2. Within ``(keys, bucket)`` a window computes local running values.
3. A summary per ``(keys, bucket)`` (count, sums, extremes) is scanned per
   key in bucket order: one row per bucket, so that scan is small.
4. Each row combines its local value with its bucket's carry-in.

A key that is much larger than a bucket spans several buckets and is cut
into bounded pieces; many small keys share one bucket.  Bucket count
defaults to ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.sources.tables import materialize

BUCKET = "_bkt"


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def range_bucketed(
    df: DataFrame, keys: Sequence[str], order: Sequence, buckets: int | None = None
) -> DataFrame:
    """Rows of ``df`` with ``_bkt``: the index of their range of ``(keys, order)``."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *_cols(keys), *_cols(order)).withColumn(
        BUCKET, F.spark_partition_id()
    )
    return materialize(ranged)


def local_window(keys: Sequence[str], order: Sequence) -> Window:
    return Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-bucket carries.  Without keys the summary has at most one
    row per bucket, a proven bound, so it is broadcast."""
    if not keys:
        summary = F.broadcast(summary)
    return df.join(summary, on=[*keys, BUCKET])


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    sums: Sequence[str] = (),
    buckets: int | None = None,
    bucketed: DataFrame | None = None,
) -> DataFrame:
    """Add ``pos`` (1-based rank in ``order`` within ``keys``), ``n`` (rows of
    the key) and for each column ``c`` in ``sums`` the inclusive running sum
    ``cum_c`` and key total ``tot_c`` (nulls count as 0; sums are exact
    decimals)."""
    keys = list(keys)
    db = bucketed if bucketed is not None else range_bucketed(df, keys, order, buckets)
    w = running(local_window(keys, order))
    local = db.withColumn("_lrn", F.row_number().over(w))
    for c in sums:
        local = local.withColumn(
            f"_lcum_{c}", F.sum(F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,0)")).over(w)
        )
    aggs = [F.count(F.lit(1)).alias("_bn")] + [
        F.sum(F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,0)")).alias(f"_bs_{c}") for c in sums
    ]
    summary = db.groupBy(*keys, BUCKET).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    whole = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = summary.withColumn("_cn", F.coalesce(F.sum("_bn").over(earlier), F.lit(0))).withColumn(
        "n", F.sum("_bn").over(whole)
    )
    for c in sums:
        summary = summary.withColumn(
            f"_cs_{c}", F.coalesce(F.sum(f"_bs_{c}").over(earlier), F.lit(0))
        ).withColumn(f"tot_{c}", F.sum(f"_bs_{c}").over(whole))
    keep = [*keys, BUCKET, "_cn", "n"] + [x for c in sums for x in (f"_cs_{c}", f"tot_{c}")]
    out = _join_summary(local, summary.select(*keep), keys)
    out = out.withColumn("pos", (F.col("_cn") + F.col("_lrn")).cast("long"))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_cs_{c}") + F.col(f"_lcum_{c}"))
    drop = ["_lrn", "_cn"] + [x for c in sums for x in (f"_lcum_{c}", f"_cs_{c}")]
    return out.drop(*drop)


def suffix_max_after(
    db: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``max_after``: the largest non-null ``value`` strictly after each
    row within its key (null if none).  ``db`` must be range-bucketed on the
    ascending order of the columns named in ``order``.  The suffix is a
    running max in *descending* order, which is linear; a current-row to
    unbounded-following frame would be quadratic."""
    keys = list(keys)
    desc = [F.col(c).desc() for c in order]
    w_after = Window.partitionBy(*keys, BUCKET).orderBy(*desc).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = db.withColumn("_lmax", F.max(value).over(w_after))
    summary = db.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bmax"))
    later = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("_cmax", F.max("_bmax").over(later)).select(*keys, BUCKET, "_cmax")
    out = _join_summary(local, summary, keys)
    return out.withColumn("max_after", F.greatest("_lmax", "_cmax")).drop("_lmax", "_cmax")


def best_run(
    db: DataFrame, keys: Sequence[str], order: Sequence, value: str
) -> DataFrame:
    """Per key, the non-empty run of consecutive non-null rows with the
    largest sum: ``total, start_pos, end_pos`` (ties: earliest start, then
    earliest end).  ``db`` must come from :func:`prefix_scan` on ``value``
    (it needs ``pos`` and ``cum_<value>``) over a range-bucketed table.

    For an end row b the best start a <= b minimises the sum before a, so a
    running minimum of ``(sum before a, pos of a)`` - carried across buckets
    like any prefix - gives every end's best run in one pass.
    """
    keys = list(keys)
    v = F.col(value)
    cum = F.col(f"cum_{value}")
    present = v.isNotNull()
    before = cum - v.cast("decimal(38,0)")
    cand = F.when(present, F.struct(before.alias("p"), F.col("pos").alias("q")))
    w = running(local_window(keys, order))
    local = db.withColumn("_lmin", F.min(cand).over(w))
    summary = (
        db.filter(present)
        .groupBy(*keys, BUCKET)
        .agg(F.min(F.struct(before.alias("p"), F.col("pos").alias("q"))).alias("_bmin"))
    )
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_cmin", F.min("_bmin").over(ws)).select(*keys, BUCKET, "_cmin")
    if not keys:
        summary = F.broadcast(summary)
    joined = local.filter(present).join(summary, on=[*keys, BUCKET], how="left")
    best = F.least(F.col("_lmin"), F.col("_cmin"))
    runs = joined.select(
        *keys,
        (cum - best["p"]).alias("total"),
        best["q"].alias("start_pos"),
        F.col("pos").alias("end_pos"),
    )
    pick = F.max(
        F.struct(
            F.col("total"), (-F.col("start_pos")).alias("ns"), (-F.col("end_pos")).alias("ne")
        )
    ).alias("_best")
    agg = runs.groupBy(*keys).agg(pick) if keys else runs.agg(pick)
    return agg.select(
        *keys,
        F.col("_best.total").cast("long").alias("total"),
        (-F.col("_best.ns")).cast("long").alias("start_pos"),
        (-F.col("_best.ne")).cast("long").alias("end_pos"),
    ).filter(F.col("total").isNotNull())
