"""Interval sweeps: peak concurrency and occupancy timelines.

Closed intervals ``[start, end]``: an interval starting at the instant
another ends overlaps it.  Instead of a self-join over all pairs, endpoints
are counted per ``(keys, instant)`` (a partial aggregate, so a busy key never
moves its raw rows) and swept with one running sum per key:

    present(t) = sum(opens at <= t) - sum(closes at < t)

The sweep window holds one row per distinct endpoint instant of a key, so
callers key by a natural bucket (station and day, UTC day); time grids bound
each window partition (1,440 minutes or 86,400 seconds a day).  Without keys the
sweep runs over all time, in ranges that carry over how many intervals are open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.ordered import prefix_scan
from runnel.sources.tables import materialize


def endpoint_counts(df: DataFrame, start: str, end: str, keys: Sequence[str]) -> DataFrame:
    """Per ``(keys, at)``: ``opens`` (intervals starting) and ``closes`` (ending)."""
    keys = list(keys)
    points = df.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(start).alias("at"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                F.struct(F.col(end).alias("at"), F.lit(0).alias("o"), F.lit(1).alias("c")),
            )
        ).alias("_p"),
    )
    return points.groupBy(*keys, F.col("_p.at").alias("at")).agg(
        F.sum("_p.o").cast("long").alias("opens"), F.sum("_p.c").cast("long").alias("closes")
    )


def occupancy(df: DataFrame, start: str, end: str, keys: Sequence[str]) -> DataFrame:
    """Per ``(keys, at)`` endpoint instant: ``opens``, ``closes`` and
    ``present``, the intervals containing ``at``."""
    keys = list(keys)
    counts = endpoint_counts(df, start, end, keys)
    if not keys:
        swept = prefix_scan(counts, [], ["at"], ["opens", "closes"])
        present = F.col("cum_opens") - F.col("cum_closes") + F.col("closes")
        return swept.select("at", "opens", "closes", present.cast("long").alias("present"))
    run = Window.partitionBy(*keys).orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = F.sum(F.col("opens") - F.col("closes")).over(run)
    return counts.withColumn("present", (net + F.col("closes")).cast("long"))


def peak_concurrency(
    df: DataFrame, start: str, end: str, keys: Sequence[str], out: str = "peak"
) -> DataFrame:
    """Per key, the most intervals open at one instant (the number of
    resources needed).  Keys without intervals give no row; without keys there is one
    row, 0 if the table is empty."""
    keys = list(keys)
    occ = occupancy(df, start, end, keys)
    peak = F.max("present").cast("long")
    if not keys:
        return occ.agg(F.coalesce(peak, F.lit(0)).cast("long").alias(out))
    return occ.groupBy(*keys).agg(peak.alias(out))


def assign_places(
    df: DataFrame, unique_id: str, start: str, end: str, keys: Sequence[str], out: str = "place"
) -> DataFrame:
    """``unique_id`` and ``out``: a place for each interval, numbered from 1 within its
    key, so that intervals that share an instant never share a place and each key uses
    no more places than its peak.

    Intervals are taken by start.  One opens a new place exactly when more are present
    than ever before in its key.  The others take freed places in the order in which
    these became free: the r-th to reuse one follows the r-th to end.  Both are ranks,
    so every interval finds the one before it on its place by a join, and the chains
    that this makes are followed in steps that double (pointer jumping; Wyllie, "The
    Complexity of Parallel Computations", 1979).  No step looks at a key as a whole.

    Start and end must not be null, and no interval may end before it starts."""
    rows = materialize(
        df.select(F.struct(*keys).alias("_key"), F.col(unique_id).alias("_id"), F.col(start).alias("_from"), F.col(end).alias("_to"))
    )
    earlier = Window.partitionBy("_key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = occupancy(rows, "_from", "_to", ["_key"]).select(
        "_key",
        F.col("at").alias("_from"),
        F.coalesce(F.sum("closes").over(earlier), F.lit(0)).alias("freed"),
        F.coalesce(F.max("present").over(earlier), F.lit(0)).alias("opened"),
    )
    needed = F.col("pos") - F.col("freed")
    fresh = needed > F.col("opened")
    starts = prefix_scan(rows, ["_key"], ["_from", "_id"]).join(before, ["_key", "_from"]).select(
        "_key", "_id", F.when(fresh, needed).alias("_place"), F.when(~fresh, F.col("pos") - F.col("opened")).alias("_turn")
    )
    starts = materialize(starts)
    ends = prefix_scan(rows, ["_key"], ["_to", "_id"]).select("_key", F.col("pos").alias("_turn"), F.col("_id").alias("_after"))
    known = starts.filter("_place is not null").select("_id", "_place", F.lit(None).cast(rows.schema["_id"].dataType).alias("_after"))
    waiting = materialize(starts.filter("_place is null").join(ends, ["_key", "_turn"]).select("_id", "_place", "_after"))
    while not waiting.isEmpty():
        reached = known.unionByName(waiting).toDF("_after", "_place", "_next")
        step = materialize(waiting.drop("_place").join(reached, "_after").select("_id", "_place", F.col("_next").alias("_after")))
        known = known.unionByName(step.filter("_place is not null"))
        waiting = step.filter("_place is null")
    return known.select(F.col("_id").alias(unique_id), F.col("_place").cast("int").alias(out))
