"""Click-log jobs: gaps, gap sessions, capped sessions and session reports.

Every job reads ``<base>/click_log.parquet`` and shares one model:

``valid_clicks`` (one row per usable click_id) -> distinct seconds per user
-> gap sessions -> one-time cap -> rolling cap -> numbered sessions.

Per-click answers join the click rows back on ``(user_id, t)``, which spreads
even a very busy user over many join keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from runnel.operators import sessions as S
from runnel.operators.intervals import peak_concurrency
from runnel.sources.clicks import click_status, valid_clicks
from runnel.sources.tables import materialize, read_table, scratch_path

USER = ["user_id"]


@dataclass
class ClickModel:
    clicks: DataFrame  # one row per valid click
    seconds: DataFrame  # one row per (user_id, t) with gap and cap columns
    rolled: DataFrame  # seconds plus rolling-cap session_start
    sessions: DataFrame  # one row per rolling-cap session, numbered


def build_model(
    clicks: DataFrame,
    gap: int = S.DEFAULT_GAP,
    max_length: int = S.DEFAULT_MAX_LENGTH,
    rolling: bool = True,
    checkpoint_steps: bool = True,
) -> ClickModel:
    """The shared click model.  The clicks, the per-second gap table and the
    rolling starts each feed several branches of the later plans, so each
    is materialized once (a reliable checkpoint) instead of being
    recomputed per branch; this also bounds recovery work after a lost
    executor.  Callers that pass an already materialized, small input (one
    batch of an incremental store) can skip the intermediate checkpoints."""
    keep = materialize if checkpoint_steps else (lambda df: df)
    clicks = keep(clicks)
    tasks = S.tasks_for(clicks) if checkpoint_steps else None
    secs = S.second_counts(clicks, USER, "t", tasks=tasks)
    gs = keep(S.step_and_elapsed(S.gap_sessions(secs, USER, "t", gap), "t", max_length))
    rolled = sessions = None
    if rolling:
        rolled = keep(S.rolling_session_starts(gs, USER, "t", max_length, tasks))
        sessions = S.number_sessions(rolled, USER, "t", "events")
    return ClickModel(clicks, gs, rolled, sessions)


CLICK_COLUMNS = ("click_id", "user_id", "t", "event_time")


def load_model(
    spark: SparkSession, base: str, rolling: bool = True, extra: tuple[str, ...] = ()
) -> ClickModel:
    """The click model of ``<base>/click_log.parquet``.  Only the columns the
    sessions need (plus ``extra``) are kept, so the materialized clicks stay
    narrow even though pages can be kilobytes long."""
    raw = read_table(spark, base, "click_log")
    # dealt before copies are dropped: wide rows are not sorted twice, nor many by one task
    clicks = valid_clicks(raw.repartition(S.tasks_for(raw), "click_id")).select(*CLICK_COLUMNS, *extra)
    return build_model(clicks, rolling=rolling)


def _per_click(model: ClickModel, frame: DataFrame) -> DataFrame:
    """The clicks with the columns that ``frame`` has for their user and second, joined
    by more tasks as the log grows."""
    return model.clicks.repartition(S.tasks_for(model.clicks), "user_id", "t").join(frame, on=["user_id", "t"])


def _rolling_per_click(model: ClickModel, *extra: str) -> DataFrame:
    """Clicks with their rolling-cap session_start and session_no, and the columns
    ``extra`` of their second."""
    starts = model.rolled.select("user_id", "t", "session_start", *extra)
    starts = starts.repartition(S.tasks_for(starts), "user_id", "session_start")
    numbers = model.sessions.select("user_id", "session_start", "session_no")
    return _per_click(model, starts.join(numbers, on=["user_id", "session_start"]))


def click_event_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Minutes since the user's previous distinct click time, and whether
    that gap exceeds 30 minutes."""
    m = load_model(spark, base, rolling=False)
    return _per_click(m, m.seconds.select("user_id", "t", "gap_minutes", "is_break")).select(
        "click_id", "user_id", "gap_minutes", "is_break"
    )


def click_gap_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by inactivity alone: session_no = gap session + 1."""
    m = load_model(spark, base, rolling=False)
    frame = m.seconds.select("user_id", "t", (F.col("gap_no") + 1).cast("int").alias("session_no"))
    out = _per_click(m, frame)
    return out.select(
        "click_id", "user_id", "session_no", S.session_label("user_id", "session_no").alias("session_id")
    )


def click_session_elapsed(spark: SparkSession, base: str) -> DataFrame:
    """Seconds since the previous click and since the gap session's start,
    and whether the 2-hour cap is exceeded."""
    m = load_model(spark, base, rolling=False)
    frame = m.seconds.select(
        "user_id",
        "t",
        (F.col("gap_no") + 1).cast("int").alias("gap_session"),
        "step_seconds",
        "elapsed_seconds",
        F.col("over_cap").cast("int").alias("over_cap"),
    )
    return _per_click(m, frame).select(
        "click_id", "user_id", "gap_session", "step_seconds", "elapsed_seconds", "over_cap"
    )


def one_time_cap_sessions(clicks: DataFrame) -> DataFrame:
    """The one-time-cap numbering and label for every valid click."""
    m = build_model(clicks.select(*CLICK_COLUMNS), rolling=False)
    frame = m.seconds.select(
        "user_id", "t", "is_break", "step_seconds", F.col("once_no").alias("session_no")
    )
    return _per_click(m, frame).select(
        "click_id",
        "user_id",
        F.col("event_time").alias("click_time"),
        "is_break",
        "step_seconds",
        "session_no",
        S.session_label("user_id", "session_no").alias("session_id"),
    )


def run_click_sessions_job(spark: SparkSession, click_log_path: str, out_dir: str) -> DataFrame:
    """Whole job: parse raw clicks, quarantine unusable rows, collapse
    replays, label one-time-cap sessions and write both tables.

    Writes ``<out_dir>/sessions`` and ``<out_dir>/quarantine`` (Parquet);
    fails if either exists.  Returns the written sessions table.
    """
    raw = spark.read.parquet(click_log_path)
    status = click_status(raw)
    status.filter(F.col("status") != "ok").select(
        "click_id", "user_id", "page", "device", "status", "copies", "ingest_time"
    ).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    one_time_cap_sessions(valid_clicks(raw)).write.mode("errorifexists").parquet(f"{out_dir}/sessions")
    return spark.read.parquet(f"{out_dir}/sessions")


def one_time_cap_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return run_click_sessions_job(
        spark, f"{base.rstrip('/')}/click_log.parquet", scratch_path(spark, "click-sessions")
    )


def click_sessions_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Rolling 2-hour cap that re-anchors at each new session start."""
    m = load_model(spark, base)
    out = _rolling_per_click(m)
    return out.select(
        "click_id",
        "user_id",
        "session_no",
        F.timestamp_seconds("session_start").alias("session_start"),
        S.session_label("user_id", "session_no").alias("session_id"),
    )


def session_numbering_diff(spark: SparkSession, base: str) -> DataFrame:
    """Clicks whose one-time-cap number differs from the rolling-cap number."""
    m = load_model(spark, base)
    return _rolling_per_click(m, "once_no").filter(F.col("once_no") != F.col("session_no")).select(
        "click_id", "user_id", "once_no", F.col("session_no").alias("rolling_no")
    )


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per rolling-cap session: start, end, clicks and duration."""
    s = load_model(spark, base).sessions
    return s.select(
        "user_id",
        "session_no",
        F.timestamp_seconds("session_start").alias("started_at"),
        F.timestamp_seconds("session_end").alias("ended_at"),
        F.col("events").alias("clicks"),
        (F.col("session_end") - F.col("session_start")).cast("long").alias("duration_seconds"),
    )


def session_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of session start: sessions, clicks, distinct users and
    mean duration."""
    s = load_model(spark, base).sessions
    day = F.date_from_unix_date(F.floor(F.col("session_start") / S.DAY).cast("int"))
    return (
        s.withColumn("day", day)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("events").cast("long").alias("clicks"),
            F.countDistinct("user_id").alias("users"),
            F.avg((F.col("session_end") - F.col("session_start")).cast("double")).alias(
                "mean_duration_seconds"
            ),
        )
    )


def top_users_by_sessions(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` users by sessions, then clicks; ties by user_id."""
    s = load_model(spark, base).sessions
    per_user = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("long").alias("clicks")
    )
    order = [F.col("sessions").desc(), F.col("clicks").desc(), F.col("user_id").asc()]
    best = per_user.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "sessions",
        "clicks",
    )


HISTOGRAM_BOUNDS = [0, 1, 60, 300, 900, 1800, 3600, 7200]  # bucket lower bounds, seconds


def session_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rolling-cap session durations in fixed buckets, empty buckets included."""
    s = load_model(spark, base).sessions
    duration = F.col("session_end") - F.col("session_start")
    bucket = F.lit(HISTOGRAM_BOUNDS[0])
    for bound in HISTOGRAM_BOUNDS[1:]:
        bucket = F.when(duration >= bound, F.lit(bound)).otherwise(bucket)
    counts = s.groupBy(bucket.cast("long").alias("bucket_from_seconds")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("long").alias("clicks")
    )
    bounds = spark.createDataFrame([(b,) for b in HISTOGRAM_BOUNDS], "bucket_from_seconds long")
    return bounds.join(F.broadcast(counts), "bucket_from_seconds", "left").select(
        "bucket_from_seconds",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
    )


def concurrent_sessions_peak(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, the most rolling-cap sessions open at one instant.

    A session is open over [first t, last t]; one spanning midnight is split
    at the day edge and counts on both days.
    """
    s = load_model(spark, base).sessions
    start_day = F.floor(F.col("session_start") / S.DAY)
    end_day = F.floor(F.col("session_end") / S.DAY)
    pieces = s.select(
        "session_start",
        "session_end",
        F.explode(F.sequence(start_day, end_day)).alias("_d"),
    ).select(
        F.col("_d"),
        F.greatest(F.col("session_start"), F.col("_d") * S.DAY).alias("_a"),
        F.least(F.col("session_end"), F.col("_d") * S.DAY + (S.DAY - 1)).alias("_z"),
    )
    peaks = peak_concurrency(pieces, "_a", "_z", ["_d"], "peak_sessions")
    return peaks.select(F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), "peak_sessions")


def landing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Rolling-cap sessions counted by the page of their first click (the
    earliest second, ties to the smallest click_id)."""
    m = load_model(spark, base, extra=("page",))
    starts = m.rolled.filter(F.col("t") == F.col("session_start")).select("user_id", "t")
    first = _per_click(m, starts).groupBy("user_id", "t").agg(
        F.min(F.struct("click_id", "page")).alias("_landing")
    )
    return first.groupBy(F.col("_landing.page").alias("page")).agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users")
    )


def approx_daily_distinct_users(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact clicks and a HyperLogLog++ estimate of distinct users."""
    c = valid_clicks(read_table(spark, base, "click_log"))
    day = F.date_from_unix_date(F.floor(F.col("t") / S.DAY).cast("int"))
    return c.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
    )


def approx_session_length_quantiles(
    spark: SparkSession, base: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of rolling-cap session durations (rank error
    about 1/accuracy of the session count)."""
    s = load_model(spark, base).sessions
    duration = (F.col("session_end") - F.col("session_start")).cast("long")
    agg = s.agg(
        F.percentile_approx(duration, list(qs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return agg.select(
        F.posexplode("_v").alias("_i", "duration_seconds"), "sessions"
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("duration_seconds").cast("long"),
        "sessions",
    )


def run_click_ingest_job(spark: SparkSession, click_log_path: str, out_dir: str) -> DataFrame:
    """Validate the raw log: write usable clicks to ``<out_dir>/clean`` and
    the rest, with their reason, to ``<out_dir>/quarantine``.  Returns the
    per-click status table as written (clean and quarantine together)."""
    status = click_status(spark.read.parquet(click_log_path))
    status.filter(F.col("status") == "ok").write.mode("errorifexists").parquet(f"{out_dir}/clean")
    status.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    both = spark.read.parquet(f"{out_dir}/clean").unionByName(
        spark.read.parquet(f"{out_dir}/quarantine")
    )
    return both.drop("ingest_time")


def click_ingest_clean(spark: SparkSession, base: str) -> DataFrame:
    return run_click_ingest_job(
        spark, f"{base.rstrip('/')}/click_log.parquet", scratch_path(spark, "click-ingest")
    )


def events_gap_sessions(spark: SparkSession, base: str, gap: int = S.DEFAULT_GAP) -> DataFrame:
    """Gap sessions of the shared ``events`` table per user_id; every kept
    row is returned, repeated event ids included."""
    from runnel.functions.clicktime import ntz_whole_seconds

    ev = read_table(spark, base, "events").filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    ).select("event_id", "user_id", "ts", ntz_whole_seconds(F.col("ts")).alias("t"))
    return S.sessionize(ev, USER, "t", gap, None).select("event_id", "user_id", "ts", "session_no")


def sessions_rolling_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Rolling-cap sessions of each user on each device; no device is a device of its own."""
    clicks = materialize(valid_clicks(read_table(spark, base, "click_log")).select("click_id", "user_id", "device", "t"))
    return S.sessionize(clicks, ["user_id", "device"], "t").select(
        "click_id", "user_id", "device", "session_no", F.timestamp_seconds("session_start").alias("session_start")
    )


def _session_clicks(spark: SparkSession, base: str) -> tuple[DataFrame, WindowSpec]:
    """Clicks with their page and rolling-cap session_start, and the window that
    orders a session's clicks.  The cap keeps even a crawler's sessions short."""
    m = load_model(spark, base, extra=("page",))
    starts = m.rolled.select("user_id", "t", "session_start")
    clicks = _per_click(m, starts).repartition(S.tasks_for(m.clicks), "user_id", "session_start")
    return clicks, Window.partitionBy("user_id", "session_start").orderBy("t", "click_id")


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often users go from one page directly to the next within a session, and
    how many users do."""
    clicks, in_order = _session_clicks(spark, base)
    steps = clicks.select("user_id", F.col("page").alias("from_page"), F.lead(F.struct("page")).over(in_order).alias("to"))
    steps = steps.filter(F.col("to").isNotNull()).groupBy("from_page", F.col("to.page").alias("to_page"), "user_id").count()
    return steps.groupBy("from_page", "to_page").agg(F.sum("count").alias("transitions"), F.count("user_id").alias("users"))


def checkout_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each UTC day, and how many of them search, then add to the cart,
    then go to the checkout."""
    clicks, in_order = _session_clicks(spark, base)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    steps = clicks.withColumn("searched", F.col("page").startswith("/search/"))
    for step, prefix, earlier in (("carted", "/cart/", "searched"), ("checked_out", "/checkout/", "carted")):
        steps = steps.withColumn(step, F.col("page").startswith(prefix) & F.coalesce(F.bool_or(earlier).over(before), F.lit(False)))
    names = ["searched", "carted", "checked_out"]
    sessions = steps.groupBy("user_id", "session_start").agg(*[F.bool_or(c).alias(c) for c in names])
    day = F.date_from_unix_date(F.floor(F.col("session_start") / S.DAY).cast("int"))
    return sessions.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("sessions"), *[F.count_if(c).alias(c) for c in names])
