"""Raw click log: validation, replay collapse and quarantine.

A landed click log repeats whole rows when a delivery is replayed, carries
null users and time text in many shapes.  ``click_status`` gives one row per
click_id with the reason it is or is not usable; ``valid_clicks`` keeps the
usable ones with their parsed instant and whole-second time ``t``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.functions.clicktime import whole_seconds, with_event_time

STATUS_OK = "ok"
STATUS_NULL_USER = "null_user"
STATUS_BAD_TIME = "bad_time"


def with_parsed_time(raw: DataFrame, text_col: str = "click_time") -> DataFrame:
    """Add ``event_time`` (UTC instant or null) and ``status`` to raw rows."""
    parsed = with_event_time(raw, text_col)
    status = (
        F.when(F.col("user_id").isNull(), F.lit(STATUS_NULL_USER))
        .when(F.col("event_time").isNull(), F.lit(STATUS_BAD_TIME))
        .otherwise(F.lit(STATUS_OK))
    )
    return parsed.withColumn("status", status)


def valid_clicks(raw: DataFrame) -> DataFrame:
    """One row per usable click_id: click_id, user_id, event_time, t, page,
    device, ingest_time.

    Copies of one click are identical, so any copy is kept.  Replays are
    collapsed first, so the time parse runs once per click and after the
    shuffle, in as many tasks as there are shuffle partitions.
    """
    deduped = raw.dropDuplicates(["click_id"])
    parsed = with_parsed_time(deduped).filter(F.col("status") == STATUS_OK)
    return parsed.select(
        "click_id",
        "user_id",
        "event_time",
        whole_seconds(F.col("event_time")).alias("t"),
        "page",
        "device",
        "ingest_time",
    )


def click_status(raw: DataFrame) -> DataFrame:
    """One row per click_id with its status, copy count and arrival delay.

    Columns: click_id, user_id, event_time, page, device, status, copies,
    late_seconds, ingest_time.  ``event_time`` and ``late_seconds`` are null
    unless the status is ``ok``.
    """
    per_click = raw.groupBy("click_id").agg(
        F.first("user_id").alias("user_id"),
        F.first("click_time").alias("click_time"),
        F.first("page").alias("page"),
        F.first("device").alias("device"),
        F.first("ingest_time").alias("ingest_time"),
        F.count(F.lit(1)).alias("copies"),
    )
    parsed = with_parsed_time(per_click)
    ok = F.col("status") == STATUS_OK
    # Integral division truncates toward zero, as the delay is defined.
    late = F.expr("(unix_micros(ingest_time) - unix_micros(event_time)) div 1000000")
    return parsed.select(
        "click_id",
        "user_id",
        F.when(ok, F.col("event_time")).alias("event_time"),
        "page",
        "device",
        "status",
        "copies",
        F.when(ok, late).alias("late_seconds"),
        "ingest_time",
    )
