"""Sessionization of event tables by inactivity gap and session length cap.

Design for skew
---------------
One key (a crawler, say) may hold a large share of all events.  Two steps
keep every task bounded however the keys are skewed:

1. Events are first reduced to *distinct seconds* per key
   (:func:`second_counts`).  Session rules only look at whole-second times,
   and ties share a session, so the distinct seconds carry all the
   information; the reduction runs within a key's day, or as a partial (map-side)
   aggregate where the number of rows is not known.
2. Ordered window work on the distinct seconds is partitioned by
   ``(keys, day bucket)``, so one window partition holds at most 86,400 rows.
   What crosses a bucket edge (previous time, breaks so far, the current gap
   session's start) is carried in from a per-bucket summary whose windows
   have one row per key and day: the two-level prefix scan of Blelloch's
   "Prefix Sums and Their Applications".

Rules
-----
* ``t`` is a whole-second epoch time.  A *break* is a gap of more than
  ``gap`` seconds from the key's previous distinct ``t``; exactly ``gap``
  stays in the session.  The gap session number ``gap_no`` (0-based) counts
  breaks up to ``t``.
* The *one-time cap* adds 1 to the session number when ``t`` is more than
  ``max_length`` after the gap session's first ``t`` - once, however long the
  gap session runs, and even where that repeats the next gap session's number.
* The *rolling cap* starts a new session at the first ``t`` more than
  ``max_length`` after the current session's start.  Each start depends on
  the previous one.  In gap sessions that last longer than the cap (shorter ones
  are one session) the starts are followed within each day, from every second that
  can be the first start of that day, and then from day to day; no gap session is
  held as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.sources.tables import materialize

DEFAULT_GAP = 1800
DEFAULT_MAX_LENGTH = 7200
DAY = 86400
ROWS_A_TASK = 200_000
LABEL_SEPARATOR = " session_val----->"


def tasks_for(events: DataFrame) -> int:
    """How many tasks share work on the rows of ``events``, which are stored: the more
    rows, the more tasks, so that none needs more memory."""
    return 1 + events.count() // ROWS_A_TASK


def second_counts(events: DataFrame, keys: Sequence[str], t: str = "t", weight: str | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct ``(keys, t)`` with ``events``: the number of rows at that second, or the
    sum of their ``weight``.  With ``tasks`` (see :func:`tasks_for`) the rows are dealt to
    so many parts by key and day, as :func:`gap_sessions` needs them."""
    count = (F.sum(weight) if weight else F.count(F.lit(1))).alias("events")
    if not tasks:
        return events.groupBy(*keys, t).agg(count)
    day = F.floor(F.col(t) / F.lit(DAY))
    return events.repartition(tasks, *keys, day).groupBy(*keys, t, day.alias("_day")).agg(count).drop("_day")


def gap_sessions(
    seconds: DataFrame,
    keys: Sequence[str],
    t: str = "t",
    gap: int = DEFAULT_GAP,
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Add gap-session columns to one row per distinct ``(keys, t)``.

    Adds ``prev_t`` (the key's previous distinct time, null for the first),
    ``is_break`` (1 when ``t - prev_t > gap``), ``gap_no`` (0-based gap
    session) and ``gap_start`` (first ``t`` of the gap session).
    """
    keys = list(keys)
    tc = F.col(t)
    s = seconds.withColumn("_b", F.floor(tc / F.lit(bucket_seconds)))
    wb = Window.partitionBy(*keys, "_b").orderBy(t)
    run_b = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_prev_in", F.lag(t).over(wb))
    s = s.withColumn(
        "_brk_in", F.when(tc - F.col("_prev_in") > F.lit(gap), F.lit(1)).otherwise(F.lit(0))
    )
    s = s.withColumn("_rb", F.sum("_brk_in").over(run_b))
    s = s.withColumn("_lb", F.max(F.when(F.col("_brk_in") == 1, tc)).over(run_b))

    # the last second of a bucket has seen all of it
    summary = s.withColumn("_first", F.first(t).over(run_b)).withColumn("_next_in", F.lead(t).over(wb)).filter("_next_in is null")
    summary = summary.select(*keys, "_b", "_first", tc.alias("_last"), F.col("_rb").alias("_nb"), F.col("_lb").alias("_last_brk"))
    ws = Window.partitionBy(*keys).orderBy("_b")
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_last", F.lag("_last").over(ws))
    summary = summary.withColumn(
        "_fb",
        F.when(
            F.col("_prev_last").isNotNull() & (F.col("_first") - F.col("_prev_last") > F.lit(gap)),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    summary = summary.withColumn(
        "_starts_gs", F.col("_prev_last").isNull() | (F.col("_fb") == 1)
    )
    summary = summary.withColumn(
        "_g_base",
        F.coalesce(F.sum(F.col("_nb") + F.col("_fb")).over(earlier), F.lit(0)) + F.col("_fb"),
    )
    summary = summary.withColumn(
        "_gs_last",
        F.greatest(F.col("_last_brk"), F.when(F.col("_starts_gs"), F.col("_first"))),
    )
    summary = summary.withColumn(
        "_gs_carry", F.last("_gs_last", ignorenulls=True).over(earlier)
    ).select(*keys, "_b", "_prev_last", "_fb", "_starts_gs", "_g_base", "_first", "_gs_carry")

    out = s.join(summary, on=[*keys, "_b"])
    inner = F.col("_prev_in").isNotNull()
    return out.select(
        *[c for c in seconds.columns],
        F.coalesce(F.col("_prev_in"), F.col("_prev_last")).alias("prev_t"),
        F.when(inner, F.col("_brk_in")).otherwise(F.col("_fb")).cast("int").alias("is_break"),
        (F.col("_g_base") + F.col("_rb")).cast("int").alias("gap_no"),
        F.coalesce(
            F.col("_lb"), F.when(F.col("_starts_gs"), F.col("_first")), F.col("_gs_carry")
        ).alias("gap_start"),
    )


def step_and_elapsed(gs: DataFrame, t: str = "t", max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """From :func:`gap_sessions` output add ``gap_minutes``, ``step_seconds``,
    ``elapsed_seconds``, ``over_cap`` and the one-time-cap ``once_no``."""
    tc = F.col(t)
    first_of_gs = F.col("prev_t").isNull() | (F.col("is_break") == 1)
    return (
        gs.withColumn(
            "gap_minutes",
            F.when(F.col("prev_t").isNull(), F.lit(0.0)).otherwise(
                (tc - F.col("prev_t")).cast("double") / F.lit(60.0)
            ),
        )
        .withColumn("step_seconds", F.when(first_of_gs, F.lit(0)).otherwise(tc - F.col("prev_t")).cast("long"))
        .withColumn("elapsed_seconds", (tc - F.col("gap_start")).cast("long"))
        .withColumn(
            "over_cap",
            F.when(F.col("elapsed_seconds") > F.lit(max_length), F.lit(1)).otherwise(F.lit(0)),
        )
        .withColumn("once_no", (F.col("gap_no") + F.col("over_cap") + F.lit(1)).cast("int"))
    )


def _chained_starts(days: DataFrame, by: Sequence[str], max_length: int) -> DataFrame:
    """``by, _s``: all session starts of gap sessions given as ``by, _day, _first, _t``:
    the sorted seconds of each day, and the first of the whole gap session.

    A session that began the day before is full at most ``max_length`` into a day, so
    few seconds can be the first start of that day.  From each of them follows the last
    start of the day; these alone are chained over the days of a gap session."""

    @F.pandas_udf("array<long>")
    def last_starts(seconds: pd.Series, first: pd.Series) -> pd.Series:
        found = []
        for t, start in zip(seconds, first):
            follow = np.searchsorted(t, t + max_length, "right")
            near = 0 if t[0] == start else np.searchsorted(t, t[0] // DAY * DAY + max_length, "right")
            at = np.arange(min(near + 1, len(t)))
            while (follow[at] < len(t)).any():
                at = np.where(follow[at] < len(t), follow[at], at)
            found.append(t[at])
        return pd.Series(found)

    @F.pandas_udf("array<long>")
    def first_starts(starts: pd.Series, last: pd.Series) -> pd.Series:
        found = []
        for t, end in zip(starts, last):
            at = [0]
            while (follow := np.searchsorted(t, end[at[-1]] + max_length, "right")) < len(t):
                at.append(follow)
            found.append(t[at])
        return pd.Series(found)

    @F.pandas_udf("array<long>")
    def starts_from(seconds: pd.Series, first: pd.Series) -> pd.Series:
        found = []
        for t, start in zip(seconds, first):
            at = [np.searchsorted(t, start)]
            while (follow := np.searchsorted(t, t[at[-1]] + max_length, "right")) < len(t):
                at.append(follow)
            found.append(t[at])
        return pd.Series(found)

    ends = days.select(*by, "_t", last_starts("_t", "_first").alias("_end"))
    pairs = F.arrays_zip(F.slice("_t", 1, F.size("_end")).alias("start"), F.col("_end").alias("end"))
    chains = ends.groupBy(*by).agg(F.sort_array(F.flatten(F.collect_list(pairs))).alias("_p"))
    firsts = chains.select(*by, F.explode(first_starts("_p.start", "_p.end")).alias("_s"))
    firsts = firsts.withColumn("_day", F.floor(F.col("_s") / F.lit(DAY)))
    return days.join(firsts, [*by, "_day"]).select(*by, F.explode(starts_from("_t", "_s")).alias("_s"))


def rolling_session_starts(
    gs: DataFrame,
    keys: Sequence[str],
    t: str = "t",
    max_length: int = DEFAULT_MAX_LENGTH,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``session_start`` under the rolling cap to :func:`gap_sessions` output.

    Up to ``max_length`` after ``gap_start`` that is the start, however long the gap
    session is.  Only later seconds are dealt anew: the starts among them are found a
    day at a time, and each takes the latest start up to it, among those of the days
    that a session can reach, so no task sorts more than a day of a gap session at once.
    With ``tasks`` (see :func:`tasks_for`) seconds meet their starts in so many parts.
    """
    by = [*keys, "gap_no"]
    tc = F.col(t)
    day = F.floor(tc / F.lit(DAY)).alias("_day")
    over = tc - F.col("gap_start") > F.lit(max_length)
    later = gs.filter(over)
    seconds = later.select(*by, "gap_start", t).unionByName(later.select(*by, "gap_start").distinct().withColumn(t, F.col("gap_start")))
    days = seconds.groupBy(*by, day).agg(F.min("gap_start").alias("_first"), F.sort_array(F.collect_list(t)).alias("_t"))
    starts = _chained_starts(materialize(days), by, max_length)
    reached = F.sequence(F.floor(F.col("_s") / F.lit(DAY)), F.floor((F.col("_s") + F.lit(max_length)) / F.lit(DAY)))
    starts = starts.select(*by, "_s", F.explode(reached).alias("_day"))
    if tasks:
        starts = starts.repartition(tasks, *by, "_day")
    starts = starts.groupBy(*by, "_day").agg(F.collect_list("_s").alias("_starts"))
    latest = F.array_max(F.filter("_starts", lambda s: s <= tc)).alias("session_start")
    found = later.select("*", day).join(starts, [*by, "_day"]).select(*gs.columns, latest)
    return gs.filter(~over).withColumn("session_start", F.col("gap_start")).unionByName(found)


def number_sessions(
    rolled: DataFrame, keys: Sequence[str], t: str = "t", weight: str | None = "events"
) -> DataFrame:
    """One row per session of :func:`rolling_session_starts` output.

    Columns: keys, session_no (1-based by start), session_start, session_end
    (epoch seconds), ``events`` (sum of ``weight``, or distinct seconds).
    The numbering window has one row per session of a key.
    """
    keys = list(keys)
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    sessions = rolled.groupBy(*keys, "session_start").agg(
        F.max(t).alias("session_end"), measure.cast("long").alias("events")
    )
    w = Window.partitionBy(*keys).orderBy("session_start")
    return sessions.withColumn("session_no", F.row_number().over(w).cast("int"))


def sessionize(
    df: DataFrame, keys: Sequence[str], t: str, gap: int = DEFAULT_GAP, max_length: int | None = DEFAULT_MAX_LENGTH
) -> DataFrame:
    """The rows of ``df`` with ``session_no`` (1-based per key) and
    ``session_start`` (epoch seconds), by the gap and the rolling cap, or by the
    gap alone if ``max_length`` is None.

    ``t`` is a column of whole epoch seconds.  Keys compare exactly and null is a
    key of its own; rows without a time are kept with null sessions.  ``df`` is
    read twice, so callers materialize what is costly to compute.
    """
    rows = df.withColumn("_key", F.struct(*keys)).withColumn("_t", F.col(t))
    tasks = tasks_for(rows)
    seconds = second_counts(rows.filter("_t is not null"), ["_key"], "_t", tasks=tasks)
    gs = gap_sessions(seconds, ["_key"], "_t", gap)
    if max_length is None:
        found = gs.select("_key", "_t", (F.col("gap_no") + 1).cast("int").alias("session_no"), F.col("gap_start").alias("session_start"))
    else:
        rolled = materialize(rolling_session_starts(materialize(gs), ["_key"], "_t", max_length, tasks))
        numbers = number_sessions(rolled, ["_key"], "_t").select("_key", "session_start", "session_no")
        found = rolled.select("_key", "_t", "session_start").join(numbers, ["_key", "session_start"])
    return rows.join(found, ["_key", "_t"], "left").select(*df.columns, "session_no", "session_start")


def session_table(
    events: DataFrame, keys: Sequence[str], gap: int = DEFAULT_GAP, max_length: int | None = DEFAULT_MAX_LENGTH, weight: str | None = None, tasks: int | None = None
) -> DataFrame:
    """One row per session of ``events``, which have whole epoch seconds ``t``: the keys,
    ``session_start`` and ``session_end`` as timestamps, and ``events``, how many it
    has (or the sum of their ``weight``).  By the gap and the rolling cap, or by the gap
    alone if ``max_length`` is None.  ``tasks`` is as in :func:`second_counts`."""
    seconds = materialize(gap_sessions(second_counts(events, keys, weight=weight, tasks=tasks), keys, gap=gap))
    if max_length is None:
        started = seconds.withColumn("session_start", F.col("gap_start"))
    else:
        started = rolling_session_starts(seconds, keys, max_length=max_length, tasks=tasks)
    found = started.groupBy(*keys, "session_start").agg(F.max("t").alias("session_end"), F.sum("events").alias("events"))
    return found.withColumns({c: F.timestamp_seconds(c) for c in ("session_start", "session_end")})


def session_label(user, number) -> "F.Column":
    """``user + ' session_val----->' + number``; null when the user is null."""
    return F.concat(F.col(user).cast("string"), F.lit(LABEL_SEPARATOR), F.col(number).cast("string"))
