"""Streams over files equal the batch answers, across a stop and restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from runnel.plans.clicks import build_model
from runnel.sources.clicks import valid_clicks
from runnel.streaming import sessions as SS
from runnel.streaming import words as SW


def _land(spark, df, landing, parts):
    df = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = df.agg(F.min("_n"), F.max("_n")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        chunk = df.filter((F.col("_n") >= lo) & (F.col("_n") < lo + step)).drop("_n")
        chunk.coalesce(1).write.mode("append").parquet(landing)


def _end(spark, schema):
    return spark.createDataFrame([(None,) * len(schema)], schema)


@pytest.mark.parametrize("max_length", [None, 7200])
def test_session_streams_equal_batch(spark, sf0001, tmp_path, max_length):
    raw = spark.read.parquet(os.path.join(sf0001, "click_log.parquet"))
    model = build_model(valid_clicks(raw))
    if max_length:
        expected = model.sessions.select("user_id", "session_start", "session_end", "events")
    else:
        expected = model.seconds.groupBy("user_id", "gap_no").agg(F.min("t"), F.max("t"), F.sum("events")).drop("gap_no")
    expected = rows_of(expected.toDF("user_id", "a", "b", "clicks").select("user_id", F.timestamp_seconds("a"), F.timestamp_seconds("b"), "clicks"))
    for parts, order in ((2, "click_id"), (7, F.rand(5))):
        landing, store, state = (str(tmp_path / f"{name}{parts}") for name in ("in", "out", "state"))
        _land(spark, raw.orderBy(order), landing, parts)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        SS.run_until_end(stream, store, state, max_length=max_length)
        assert not os.path.exists(f"{store}/sessions")
        _end(spark, raw.schema).write.mode("append").parquet(landing)
        SS.run_until_end(stream, store, state, max_length=max_length)
        assert rows_of(SS.closed_sessions(spark, store)) == expected


def test_each_log_has_its_own_sessions(spark, tmp_path):
    # clicks made up for the test: click 1 is repeated, click 3 comes after the end of its log
    schema = "click_id long, user_id string, click_time string, page string, device string, ingest_time timestamp"
    clicks = [(1, "00:00"), (2, "00:10"), (1, "00:00"), None, (3, "00:05"), (4, "05:00"), None]
    landing, store, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    for click in clicks:
        row = (click[0], "u", f"2026-03-01T{click[1]}:00Z", "/", "web", None) if click else (None,) * 6
        spark.createDataFrame([row], schema).write.mode("append").parquet(landing)
        SS.run_until_end(spark.readStream.schema(schema).parquet(landing), store, state)
    found = SS.closed_sessions(spark, store).select(F.date_format("session_start", "HH:mm"), F.date_format("session_end", "HH:mm"), "clicks")
    assert sorted(map(tuple, found.collect())) == [("00:00", "00:10", 2), ("00:05", "00:05", 1), ("05:00", "05:00", 1)]


def test_word_stream_equals_batch(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
    _land(spark, lines, landing, 3)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    SW.run_counts_available(SW.running_counts(stream), sink, ckpt)
    got = SW.current_counts(spark, sink)
    batch = lines.select(F.explode(F.split("value", " ", -1)).alias("word")).groupBy("word").count()
    assert rows_of(got) == rows_of(batch.select("word", F.col("count").cast("long")))


def test_a_click_dated_ahead_drops_no_others(spark, tmp_path):
    # clicks made up for the test: the first device's clock is a year ahead
    schema = "click_id long, user_id string, click_time string, page string, device string, ingest_time timestamp"
    times = ["2027-03-01T00:00:00Z", "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z", "2026-03-02T00:00:00Z"]
    for k, time in enumerate(times):
        row = (min(k, 2), "u", time, "/", "web", None)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        raw = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        SS.run_available(SS.valid_click_stream(raw), str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(r.click_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1, 2]


def test_sessions_outlast_a_click_dated_ahead(spark, tmp_path):
    # clicks made up for the test: the first device's clock is a year ahead, click 4 arrives after two months
    schema = "click_id long, user_id string, click_time string, page string, device string, ingest_time timestamp"
    clicks = [("a", "2027-03-01T00:00:00Z", "2026-03-01"), ("b", "2026-03-01T00:00:00Z", "2026-03-01"), ("b", "2026-03-01T00:01:00Z", "2026-03-02")]
    clicks += [("b", "2026-03-05T00:00:00Z", "2026-03-05"), ("b", "2026-03-01T00:02:00Z", "2026-05-01"), ("c", "2028-01-01T00:00:00Z", "2028-01-01")]
    for k, (user, time, arrival) in enumerate(clicks):
        row = (k, user, time, "/", "web", dt.datetime.fromisoformat(arrival))
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"n={k}"))
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in" / "n=*"))
    SS.run_available(SS.gap_session_stream(raw, delay="31 days"), str(tmp_path / "out"), str(tmp_path / "state"))
    SS.run_available(SS.late_click_stream(raw, "31 days"), str(tmp_path / "late"), str(tmp_path / "late-state"))
    found = spark.read.parquet(str(tmp_path / "out")).select("user_id", F.unix_seconds("session_end") - F.unix_seconds("session_start"), "clicks")
    assert sorted(map(tuple, found.collect())) == [("a", 0, 1), ("b", 0, 1), ("b", 60, 2)]
    assert [r.click_id for r in spark.read.parquet(str(tmp_path / "late")).collect()] == [4]


def test_many_users_share_few_states(spark, tmp_path, monkeypatch):
    # clicks made up for the test: each user has a session of three clicks, two of them in the same second, and one of a single click
    monkeypatch.setattr(SS, "USER_GROUPS", 2)
    schema = "click_id long, user_id string, click_time string, page string, device string, ingest_time timestamp"
    times, end = ["10:00:00", "10:30:00", "10:30:00.5", "11:00:01"], dt.datetime(2027, 1, 1)
    rows = [(4 * u + k, f"u{u}", f"2026-03-01T{t}Z", "/", "web", dt.datetime(2026, 3, 1, 11)) for k, t in enumerate(times) for u in range(20)]
    states = []
    for landed in (rows[:50], rows[50:], [(-1, "last", "2027-01-01T00:00:00Z", "/", "web", end)]):
        spark.createDataFrame(landed, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = SS.gap_session_stream(spark.readStream.schema(schema).parquet(str(tmp_path / "in")))
        query = SS.run_available(stream, str(tmp_path / "out"), str(tmp_path / "state"))
        states += [o.numRowsTotal for p in query.recentProgress for o in p.stateOperators if o.operatorName == "applyInPandasWithState"]
    found = spark.read.parquet(str(tmp_path / "out")).select("user_id", F.date_format("session_start", "HH:mm:ss"), F.date_format("session_end", "HH:mm:ss"), "clicks")
    expected = [(f"u{u}", *s) for u in range(20) for s in (("10:00:00", "10:30:00", 3), ("11:00:01", "11:00:01", 1))]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and max(states) == 2
