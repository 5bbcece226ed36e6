"""Structured Streaming versions of the click jobs.

All take a streaming DataFrame with the raw click-log schema.  :func:`run_available`
drives one to a Parquet sink with a checkpoint, so a stopped job resumes where it
left off without losing or repeating output.

Sessions close in one of two ways.

* :func:`run_until_end` loses no click, however late or early it comes: sessions stay
  open until the log says that it is complete.  Clicks are kept in a table beside the
  stream, and what closes them is the batch job over it, so the answer is the same
  for any order of arrival and any size of micro-batches.
* :func:`gap_session_stream` keeps little state and does not wait for an end.  Lateness
  is judged by the arrival clock (``ingest_time``), never by the times that other
  devices report.  A click that arrived more than ``delay`` after its event time is
  late: it counts in no session and belongs to :func:`late_click_stream`.  A session
  is emitted when the arrival clock shows that no click in time can extend it.  A file
  that lands more than ``ARRIVAL_SLACK`` out of order can bring clicks of sessions
  already emitted; they are then emitted as sessions of their own, not dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.clicktime import whole_seconds
from runnel.operators import sessions as S
from runnel.sources.clicks import STATUS_OK, valid_clicks, with_parsed_time

DELAY = "1 hour"
#: How far files can land out of the order in which their clicks arrived.
ARRIVAL_SLACK = "1 hour"
#: Users whose sessions :func:`gap_session_stream` closes together make one group.
USER_GROUPS = 1024


def _timed_clicks(raw: DataFrame) -> DataFrame:
    parsed = with_parsed_time(raw).filter(F.col("status") == STATUS_OK)
    timed = parsed.withColumn("t", whole_seconds(F.col("event_time"))).withColumn(
        "ts", F.timestamp_seconds("t")
    )
    return timed.dropDuplicates(["click_id"])


def valid_click_stream(raw: DataFrame) -> DataFrame:
    """Usable clicks, each click_id once: ``click_id, user_id, event_time,
    page, device, t, ts`` (``ts`` is ``t`` as a timestamp).  Every click_id is
    remembered and no click is ever late, whatever times other devices report;
    use the RocksDB state store for long streams."""
    return _timed_clicks(raw).select("click_id", "user_id", "event_time", "page", "device", "t", "ts")


def _seconds(delay: str) -> int:
    return int(pd.Timedelta(delay).total_seconds())


def _is_late(delay: str) -> Column:
    """Clicks without an arrival time are never late."""
    return F.coalesce(F.unix_seconds("ingest_time") - F.col("t") > _seconds(delay), F.lit(False))


def late_click_stream(raw: DataFrame, delay: str = DELAY) -> DataFrame:
    """Usable clicks that arrived too late for the session streams, each
    click_id once: ``click_id, user_id, event_time, page, device, ingest_time``."""
    late = _timed_clicks(raw).filter(_is_late(delay))
    return late.select("click_id", "user_id", "event_time", "page", "device", "ingest_time")


def gap_session_stream(raw: DataFrame, gap: int = S.DEFAULT_GAP, delay: str = DELAY) -> DataFrame:
    """One row per closed gap session: ``user_id, session_start,
    session_end, clicks``.  Events exactly ``gap`` seconds apart share a
    session."""
    wait = gap + _seconds(delay)

    def close(_, batches, state):
        users, counts, seconds, clicks = state.get if state.exists else ([], [], [], [])
        new = list(batches)
        users = np.concatenate([np.repeat(np.array(users, object), counts), *(x["user_id"] for x in new)])
        seconds = np.concatenate([np.array(seconds, np.int64), *(x["t"] for x in new)])
        clicks = np.concatenate([np.array(clicks, np.int64), np.ones(len(seconds) - len(clicks), np.int64)])
        place, names = pd.factorize(users)
        order = np.lexsort((seconds, place))
        place, seconds, clicks = place[order], seconds[order], clicks[order]
        same_user = np.diff(place, prepend=-1) == 0
        step = np.diff(seconds, prepend=0)
        distinct = np.flatnonzero(~same_user | (step > 0))
        starts = np.flatnonzero((~same_user | (step > gap))[distinct])
        place, seconds, clicks = place[distinct], seconds[distinct], np.add.reduceat(clicks, distinct)
        last = seconds[np.append(starts[1:], len(seconds)) - 1]
        over = last + wait < state.getCurrentWatermarkMs() // 1000
        kept = np.repeat(~over, np.diff(starts, append=len(seconds)))
        if kept.any():
            open_users, counts = np.unique(place[kept], return_counts=True)
            state.update((names[open_users].tolist(), counts.tolist(), seconds[kept].tolist(), clicks[kept].tolist()))
            state.setTimeoutTimestamp(int(last[~over].min() + wait + 1) * 1000)
        elif state.exists:
            state.remove()
        found = {"user_id": names[place[starts]], "first": seconds[starts], "last": last, "clicks": np.add.reduceat(clicks, starts)}
        yield pd.DataFrame(found)[over]

    # Spark drops rows whose own arrival lies behind the clock, but none whose arrival is null:
    # sessions are timed by the clock and get every click
    clock = {"spark.watermarkDelayMs": 1000 * _seconds(ARRIVAL_SLACK)}
    clicks = _timed_clicks(raw).filter(~_is_late(delay)).withWatermark("ingest_time", ARRIVAL_SLACK)
    # a call for each user would cost far more than its few clicks
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("group")
    clicks = clicks.select(group, "user_id", "t", F.lit(None).cast("timestamp").alias("clock", metadata=clock))
    sessions = clicks.groupBy("group").applyInPandasWithState(
        close,
        "user_id string, first long, last long, clicks long",
        "users array<string>, counts array<long>, seconds array<long>, clicks array<long>",
        "append",
        "EventTimeTimeout",
    )
    return sessions.select(
        "user_id",
        F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"),
        "clicks",
    )


def run_until_end(stream: DataFrame, store_path: str, checkpoint_path: str, gap: int = S.DEFAULT_GAP, max_length: int | None = None) -> None:
    """Take in all clicks available now, and close their sessions once the log ends.

    A row without ``click_id`` marks the end of the log; its micro-batch is the last
    one of that log, and what comes later starts the next.  Sessions follow the gap
    and, if ``max_length`` is given, the rolling cap.  Each micro-batch writes only
    folders named after it, so one that is repeated after a stop changes nothing."""

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ends = batch.filter("click_id is null").limit(1).select("click_id", "user_id", F.lit(None).cast("long").alias("t"))
        clicks = valid_clicks(batch.filter("click_id is not null")).select("click_id", "user_id", "t")
        clicks.unionByName(ends).write.mode("overwrite").parquet(f"{store_path}/clicks/batch={batch_id}")
        kept = spark.read.parquet(f"{store_path}/clicks").filter(F.col("batch") <= batch_id)
        closed = [r.batch for r in kept.filter("click_id is null").select("batch").distinct().orderBy("batch").collect()]
        if batch_id in closed:
            log = kept.filter("click_id is not null").filter(F.col("batch") > ([-1, *closed][-2]))
            found = S.session_table(log.dropDuplicates(["click_id"]), ["user_id"], gap, max_length, tasks=S.tasks_for(log))
            found.write.mode("overwrite").parquet(f"{store_path}/sessions/log={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(availableNow=True)
    writer.foreachBatch(take).start().awaitTermination()


def closed_sessions(spark: SparkSession, store_path: str) -> DataFrame:
    """The sessions of all logs that have ended: ``user_id, session_start,
    session_end, clicks``."""
    found = spark.read.parquet(f"{store_path}/sessions")
    return found.select("user_id", "session_start", "session_end", F.col("events").alias("clicks"))


def invalid_click_stream(raw: DataFrame) -> DataFrame:
    """Rows with a null user or an invalid time, with their status."""
    parsed = with_parsed_time(raw).filter(F.col("status") != STATUS_OK)
    return parsed.select("click_id", "user_id", "click_time", "page", "device", "ingest_time", "status")


def run_available(
    stream: DataFrame, sink_path: str, checkpoint_path: str, name: str | None = None
) -> StreamingQuery:
    """Process everything available now into a Parquet sink (append mode)
    and stop; the checkpoint makes a rerun continue, exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
