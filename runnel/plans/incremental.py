"""Stored tables kept current as batches land.

Sessions: each daily batch adds a folder of its new clicks, and one of the changes
that they make to the rolling-cap sessions of the users they touch - late clicks may
merge, split or move sessions.  Days that wait together are taken in together, and leave
what they would have left one by one.  Nothing stored is rewritten.  The sessions after any
batch are the last change of each up to it, so every version stays readable.  What a
batch writes depends on the batches before it alone, and it counts only once its day
stands in the list of commits; a batch that was stopped, or is run again, leaves the
same clicks, changes and versions.

Word counts: each group of landed files produces a new version folder
holding the full counts and the list of applied files; a version becomes
current only when its number is appended to the commit log, so a stop
between writes never double-counts, and files already applied are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runnel.operators import words as W
from runnel.operators.sessions import DAY, gap_sessions, session_table, tasks_for
from runnel.sources.clicks import valid_clicks
from runnel.sources.tables import materialize, scratch_path

def _utc_day(ts: str):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _before(spark: SparkSession, store: str, table: str, day: date | None) -> DataFrame | None:
    """What ``table`` holds from the batches committed before ``day`` (of all, if None)."""
    commits = _read_or_none(spark, f"{store}/commits")
    days = [] if commits is None else [r.day for r in commits.distinct().collect() if day is None or r.day < day]
    return spark.read.parquet(f"{store}/{table}").filter(F.col("batch").isin(days)) if days else None


def _last_changes(changes: DataFrame) -> DataFrame:
    """The sessions that stand after ``changes``."""
    last = F.max_by(F.struct("change", "session_end", "clicks"), "batch").alias("last")
    found = changes.groupBy("user_id", "session_start").agg(last).filter("last.change != 'delete'")
    return found.select("user_id", "session_start", "last.session_end", "last.clicks")


def _replace_days(table: DataFrame, path: str, days: Sequence[date]) -> None:
    """Write the rows of each of ``days`` to its folder ``batch=<day>``, in place of older ones."""
    if len(days) == 1:
        table.drop("batch").write.mode("overwrite").parquet(f"{path}/batch={days[0]}")
    else:
        writer = table.hint("rebalance", F.col("batch")).write.partitionBy("batch")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def apply_click_batches(spark: SparkSession, clicks: DataFrame, store: str, days: Sequence[date]) -> None:
    """Store the valid clicks (``click_id, user_id, t, day``) that arrived on each of
    ``days`` and the sessions that each day's batch changes.

    Days that wait together are taken in together.  A batch can only change sessions
    between the same two long pauses as one of its clicks, so clicks are cut there, at
    the pauses that are left once all have arrived.  The sessions of each stretch are
    then found as they stood after every batch that reached it."""
    batches = F.lit(list(days))
    known = _before(spark, store, "clicks", max(days))
    fresh = clicks.groupBy("click_id").agg(F.min(F.struct(F.col("day").alias("batch"), "user_id", "t")).alias("c")).select("click_id", "c.user_id", "c.t", "c.batch")
    if known is not None:
        known = known.filter(~F.array_contains(batches, F.col("batch")))
        fresh = fresh.join(known.select(F.col("click_id").alias("_id"), F.col("batch").alias("_earlier")), F.expr("click_id = _id and _earlier < batch"), "left_anti")
    _replace_days(fresh, f"{store}/clicks", days)
    stored = spark.read.schema("click_id long, user_id string, t long, batch date").parquet(f"{store}/clicks").filter(F.array_contains(batches, F.col("batch")))
    if known is not None:
        stored = stored.unionByName(known.join(stored.select("user_id").distinct(), "user_id", "left_semi"))

    # dealt once by user and day, which serves both counts and the gaps
    day = F.floor(F.col("t") / F.lit(DAY))
    arrived = stored.repartition(tasks_for(stored), "user_id", day).groupBy("user_id", day.alias("_day"), "t", "batch").agg(F.count(F.lit(1)).alias("n"))
    arrived = arrived.groupBy("user_id", "_day", "t").agg(F.collect_list(F.struct("batch", "n")).alias("arrived"))
    seconds = gap_sessions(arrived.drop("_day"), ["user_id"]).select("user_id", F.col("gap_no").alias("stretch"), "t", F.floor(F.col("t") / DAY).alias("_day"), "arrived")
    seconds = materialize(seconds)
    reached = seconds.select("user_id", "stretch", "t", F.explode("arrived.batch").alias("batch")).groupBy("user_id", "stretch").agg(
        F.sort_array(F.collect_set("batch")).alias("b"), F.min("t").alias("first"), F.max("t").alias("last")
    )
    # each batch with the one after it, or with itself if none of ``days`` comes next
    pairs = F.transform("b", lambda b, i: F.struct(b.alias("version"), F.when(F.array_contains(batches, F.get("b", i + 1)), F.get("b", i + 1)).otherwise(b).alias("next")))
    pairs = F.filter(pairs, lambda p: F.array_contains(batches, p["version"]) | (p["next"] > p["version"]))
    reached = reached.select("user_id", "stretch", pairs.alias("versions"), F.explode(F.sequence(F.floor(F.col("first") / DAY), F.floor(F.col("last") / DAY))).alias("_day"))
    versions = seconds.join(reached, ["user_id", "stretch", "_day"]).select("user_id", "stretch", "t", "arrived", F.inline("versions"))
    so_far = F.aggregate("arrived", F.lit(0).cast("long"), lambda n, a: n + F.when(a["batch"] <= F.col("version"), a["n"]).otherwise(0))
    versions = materialize(versions.select("user_id", "stretch", "version", "next", "t", so_far.alias("n")).filter("n > 0"))

    sessions = session_table(versions, ["user_id", "stretch", "version", "next"], weight="n", tasks=tasks_for(versions))
    state = F.struct("session_end", F.col("events").alias("clicks"))
    sides = F.inline(F.array(
        F.struct(F.col("version").alias("batch"), state.alias("new"), F.lit(None).alias("old")),
        F.struct(F.when(F.col("next") > F.col("version"), F.col("next")).alias("batch"), F.lit(None).alias("new"), state.alias("old")),
    ))
    both = sessions.select("user_id", "session_start", sides).filter(F.array_contains(batches, F.col("batch")))
    both = both.groupBy("batch", "user_id", "session_start").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.col("new") != F.col("old"), "update")
    found = both.select("batch", "user_id", "session_start", change.alias("change"), F.coalesce("new", "old").alias("s"))
    _replace_days(found.filter("change is not null").select("batch", "user_id", "session_start", "change", "s.*"), f"{store}/changes", days)
    spark.createDataFrame([(day,) for day in days], "day date").coalesce(1).write.mode("append").parquet(f"{store}/commits")


def apply_click_batch(spark: SparkSession, batch: DataFrame, store: str, day: date) -> None:
    """Store the valid clicks (``click_id, user_id, t``) that arrived on ``day`` and the
    sessions that they change."""
    apply_click_batches(spark, batch.select("click_id", "user_id", "t", F.lit(day).alias("day")), store, [day])


def session_changes(spark: SparkSession, store: str) -> DataFrame | None:
    """``batch, user_id, session_start, change, session_end, clicks`` of all batches;
    ``change`` is ``insert``, ``update`` or ``delete``."""
    return _before(spark, store, "changes", None)


def sessions_after(spark: SparkSession, store: str, day: date | None = None) -> DataFrame:
    """The sessions after the batch of ``day`` (the last one, if None), numbered for
    each user: ``user_id, session_no, started_at, ended_at, clicks``."""
    changes = session_changes(spark, store)
    table = _last_changes(changes if day is None else changes.filter(F.col("batch") <= F.lit(day)))
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("session_start"))
    return table.select("user_id", number.alias("session_no"), F.col("session_start").alias("started_at"), F.col("session_end").alias("ended_at"), "clicks")


def run_sessions_incremental(spark: SparkSession, click_log_path: str, store: str) -> None:
    """Apply the click log to ``store`` in daily batches (UTC date of ingest_time)."""
    raw = spark.read.parquet(click_log_path)
    clicks = valid_clicks(raw.repartition(tasks_for(raw), "click_id")).select("click_id", "user_id", "t", _utc_day("ingest_time").alias("day"))
    clicks = materialize(clicks)
    days = [r.day for r in clicks.select("day").distinct().orderBy("day").collect()]
    if days:
        apply_click_batches(spark, clicks, store, days)


def _session_store(spark: SparkSession, base: str) -> str:
    store = scratch_path(spark, "session-store")
    run_sessions_incremental(spark, f"{base.rstrip('/')}/click_log.parquet", store)
    return store


def sessions_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """The sessions table after all daily batches."""
    return sessions_after(spark, _session_store(spark, base))


def session_changes_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every session that a daily batch added, changed or removed."""
    changes = session_changes(spark, _session_store(spark, base))
    return changes.select(F.col("batch").alias("batch_day"), "user_id", "session_start", "change", "session_end", "clicks")


def _current_version(spark: SparkSession, store: str) -> int | None:
    commits = _read_or_none(spark, f"{store}/commits")
    if commits is None:
        return None
    return commits.agg(F.max("version")).first()[0]


def apply_file_group(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Add the tokens of the files in ``lines`` not yet applied to the
    stored counts, as a new committed version."""
    current = _current_version(spark, store)
    files = lines.select("file_name").distinct()
    if current is not None:
        applied = spark.read.parquet(f"{store}/v={current}/files")
        files = files.join(applied, "file_name", "left_anti")
    files = materialize(files)
    if files.isEmpty():
        return
    delta = W.word_count(lines.join(files, "file_name", "left_semi"), "value")
    if current is not None:
        stored = spark.read.parquet(f"{store}/v={current}/counts")
        counts = stored.unionByName(delta).groupBy("word").agg(F.sum("count").cast("long").alias("count"))
        all_files = spark.read.parquet(f"{store}/v={current}/files").unionByName(files)
    else:
        counts, all_files = delta, files
    version = 0 if current is None else current + 1
    counts.write.mode("overwrite").parquet(f"{store}/v={version}/counts")
    all_files.write.mode("overwrite").parquet(f"{store}/v={version}/files")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{store}/commits")


def run_word_count_incremental(spark: SparkSession, lines_path: str, store: str) -> DataFrame:
    """Apply landed files grouped by UTC date of ``loaded_at`` in date order
    and return the current stored counts."""
    lines = spark.read.parquet(lines_path).withColumn(
        "group_day", _utc_day("loaded_at")
    )
    days = [r.group_day for r in lines.select("group_day").distinct().orderBy("group_day").collect()]
    for day in days:
        apply_file_group(spark, lines.filter(F.col("group_day") == F.lit(day)), store)
    return spark.read.parquet(f"{store}/v={_current_version(spark, store)}/counts")


def word_count_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    return run_word_count_incremental(
        spark, f"{base.rstrip('/')}/text_lines.parquet", scratch_path(spark, "word-store")
    )
