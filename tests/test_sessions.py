"""Session rules on small hand-made click logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from runnel.operators import sessions as S
from runnel.plans import clicks as clicks_jobs
from runnel.plans.clicks import build_model, one_time_cap_sessions
from runnel.sources.clicks import valid_clicks

SCHEMA = "click_id long, user_id string, click_time string, page string, device string, ingest_time timestamp"
BASE = dt.datetime(2019, 1, 1, 11, 0, 0)


def clicks_from(spark, rows):
    """rows: (user, click_time text) pairs; ids follow row order."""
    data = [
        (i + 1, u, t, "/p", "web", dt.datetime(2019, 1, 10)) for i, (u, t) in enumerate(rows)
    ]
    return valid_clicks(spark.createDataFrame(data, SCHEMA))


def stamp(minutes, user="U"):
    t = BASE + dt.timedelta(minutes=minutes)
    return (user, t.strftime("%Y-%m-%dT%H:%M:%SZ"))


# The two users of the classic example: times and the expected numbering.
F1 = [
    ("U1", "2019-01-01T11:00:00Z"), ("U1", "2019-01-01T11:15:00Z"), ("U1", "2019-01-01T12:00:00Z"),
    ("U1", "2019-01-01T12:20:00Z"), ("U1", "2019-01-01T15:00:00Z"), ("U2", "2019-01-01T11:00:00Z"),
    ("U2", "2019-01-02T11:00:00Z"), ("U2", "2019-01-02T11:25:00Z"), ("U2", "2019-01-02T11:50:00Z"),
    ("U2", "2019-01-02T12:15:00Z"), ("U2", "2019-01-02T12:40:00Z"), ("U2", "2019-01-02T13:05:00Z"),
    ("U2", "2019-01-02T13:20:00Z"),
]
F1_GAP_MIN = [0.0, 15.0, 45.0, 20.0, 160.0, 0.0, 1440.0, 25.0, 25.0, 25.0, 25.0, 25.0, 15.0]
F1_BREAK = [0, 0, 1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0]
F1_STEP = [0, 900, 0, 1200, 0, 0, 0, 1500, 1500, 1500, 1500, 1500, 900]
F1_OVER = [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1]
F1_NO = [1, 1, 2, 2, 3, 1, 2, 2, 2, 2, 2, 3, 3]


def by_click(df, col):
    return [r[col] for r in df.orderBy("click_id").collect()]


def test_classic_example_per_click(spark):
    clicks = clicks_from(spark, F1)
    m = build_model(clicks)
    per = clicks.join(m.seconds, ["user_id", "t"])
    assert by_click(per, "gap_minutes") == F1_GAP_MIN
    assert by_click(per, "is_break") == F1_BREAK
    assert by_click(per, "step_seconds") == F1_STEP
    assert by_click(per, "over_cap") == F1_OVER
    assert by_click(per, "once_no") == F1_NO
    rolled = clicks.join(m.rolled, ["user_id", "t"]).join(
        m.sessions.select("user_id", "session_start", "session_no"), ["user_id", "session_start"]
    )
    assert by_click(rolled, "session_no") == F1_NO
    labels = by_click(one_time_cap_sessions(clicks), "session_id")
    assert labels[-1] == "U2 session_val----->3"


EDGE = {
    "limits met exactly": ([0, 30, 60, 90, 120], [1] * 5, [1] * 5, [1] * 5),
    "number collision": (
        [0, 25, 50, 75, 100, 125, 200], [1, 1, 1, 1, 1, 1, 2], [1, 1, 1, 1, 1, 2, 2], [1, 1, 1, 1, 1, 2, 3]
    ),
    "second split": (
        [0, 25, 50, 75, 100, 125, 150, 175, 200, 225, 250],
        [1] * 11,
        [1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2],
        [1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 3],
    ),
    "re-anchor": (
        [0, 25, 50, 75, 100, 125, 150, 175, 200, 225, 245],
        [1] * 11,
        [1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2],
        [1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2],
    ),
    "tie at a break": ([0, 45, 45, 50], [1, 2, 2, 2], [1, 2, 2, 2], [1, 2, 2, 2]),
    "stale table input": (
        [0, 1440, 1465, 1490, 1525, 1540, 1565, 1580],
        [1, 2, 2, 2, 3, 3, 3, 3],
        [1, 2, 2, 2, 3, 3, 3, 3],
        [1, 2, 2, 2, 3, 3, 3, 3],
    ),
}


def test_edge_cases_all_rules(spark):
    rows, expect = [], {}
    for n, (case, (minutes, none, once, rolling)) in enumerate(EDGE.items()):
        user = f"case{n}"
        rows += [stamp(m, user) for m in minutes]
        expect[user] = (case, none, once, rolling)
    clicks = clicks_from(spark, rows)
    m = build_model(clicks)
    numbers = m.sessions.select("user_id", "session_start", "session_no")
    per = (
        clicks.join(m.seconds, ["user_id", "t"])
        .join(m.rolled.select("user_id", "t", "session_start"), ["user_id", "t"])
        .join(numbers, ["user_id", "session_start"])
        .orderBy("click_id")
        .collect()
    )
    for user, (case, none, once, rolling) in expect.items():
        mine = [r for r in per if r.user_id == user]
        assert [r.gap_no + 1 for r in mine] == none, case
        assert [r.once_no for r in mine] == once, case
        assert [r.session_no for r in mine] == rolling, case


def test_whole_seconds_and_exact_gap(spark):
    rows = [
        ("A", "2019-01-01T00:00:00.1Z"), ("A", "2019-01-01T00:30:00.9Z"),
        ("B", "2019-01-01T00:00:00Z"), ("B", "2019-01-01T00:30:01Z"),
    ]
    clicks = clicks_from(spark, rows)
    per = clicks.join(build_model(clicks, rolling=False).seconds, ["user_id", "t"])
    assert by_click(per, "gap_no") == [0, 0, 0, 1]


def test_day_buckets_carry_across_midnight(spark):
    # Sessions that cross several day buckets must match a one-bucket run.
    rows = [("N", f"2019-01-0{d}T23:{m:02d}:00Z") for d in (1, 2) for m in range(40, 60, 5)]
    rows += [("N", f"2019-01-0{d}T00:{m:02d}:00Z") for d in (2, 3) for m in range(0, 40, 10)]
    clicks = clicks_from(spark, rows)
    secs = S.second_counts(clicks, ["user_id"], "t")
    small = S.gap_sessions(secs, ["user_id"], "t", bucket_seconds=600).orderBy("t").collect()
    whole = S.gap_sessions(secs, ["user_id"], "t", bucket_seconds=10**9).orderBy("t").collect()
    assert [(r.t, r.prev_t, r.is_break, r.gap_no, r.gap_start) for r in small] == [
        (r.t, r.prev_t, r.is_break, r.gap_no, r.gap_start) for r in whole
    ]


def test_rejected_rows_and_replays(spark):
    data = [
        (1, "U", "2019-01-01T00:00:00Z", "/a", "web", dt.datetime(2019, 1, 2)),
        (1, "U", "2019-01-01T00:00:00Z", "/a", "web", dt.datetime(2019, 1, 2)),
        (2, None, "2019-01-01T00:00:00Z", "/a", "web", dt.datetime(2019, 1, 2)),
        (3, "U", "N/A", "/a", "web", dt.datetime(2019, 1, 2)),
        (4, "u", "2019-01-01T00:10:00Z", "/a", None, dt.datetime(2019, 1, 2)),
        (5, "U ", "2019-01-01T00:10:00Z", "/a", None, dt.datetime(2019, 1, 2)),
    ]
    clicks = valid_clicks(spark.createDataFrame(data, SCHEMA))
    assert sorted(r.click_id for r in clicks.collect()) == [1, 4, 5]
    users = build_model(clicks).sessions.select("user_id").distinct().collect()
    assert sorted(r.user_id for r in users) == ["U", "U ", "u"]


def test_session_label_null_user(spark):
    df = spark.createDataFrame([("U2", 3), (None, 1)], "user_id string, n int")
    got = [r[0] for r in df.select(S.session_label("user_id", "n")).collect()]
    assert got == ["U2 session_val----->3", None]


def test_fold_handles_long_gap_session(spark):
    # One click every 20 minutes for 30 hours: one gap session, many caps.
    rows = [stamp(20 * i, "L") for i in range(90)]
    clicks = clicks_from(spark, rows)
    m = build_model(clicks)
    starts = sorted(r.session_start for r in m.sessions.collect())
    t0 = starts[0]
    expected, anchor = [], None
    for i in range(90):
        t = t0 + 1200 * i
        if anchor is None or t > anchor + 7200:
            anchor = t
            expected.append(t)
    assert starts == expected
    assert m.sessions.agg(F.sum("events")).first()[0] == 90


def test_rolling_cap_over_sixty_days_matches_a_plain_loop(spark):
    rng = random.Random(8)
    times = {"crawler": [0], "twice": [0], "slow": [0]}
    while times["crawler"][-1] < 60 * S.DAY:
        times["crawler"].append(times["crawler"][-1] + rng.choice([1, 300, 1800]))
    for _ in range(2000):
        times["twice"].append(times["twice"][-1] + rng.choice([600, 1200, 1801]))
        times["slow"].append(times["slow"][-1] + 1800)
    times["slow"] += [times["slow"][-1] + 7200 * k + j for k in (1, 2) for j in (0, 1)]
    expected = set()
    for user, ts in times.items():
        start = last = None
        for t in ts:
            if start is None or t - last > 1800 or t - start > 7200:
                start = t
            expected.add((user, t, start))
            last = t
    rows = spark.createDataFrame([(u, t) for u, ts in times.items() for t in ts], "user_id string, t long")
    found = S.sessionize(rows, ["user_id"], "t").collect()
    assert {(r.user_id, r.t, r.session_start) for r in found} == expected and len(found) == len(expected)


def test_transitions_follow_ties_and_cross_midnight(spark, tmp_path):
    # clicks made up for the test: 2 and 3 are tied, 4 comes after midnight, 6 after the cap of two hours
    times = ["23:30:00", "23:50:00", "23:50:00.9", "2 00:10:00", "2 00:39:00", "2 01:09:00", "2 01:35:00"]
    rows = [(k, "u", f"2026-03-0{x if x[1] == ' ' else '1 ' + x}", f"/{k}", "web", None) for k, x in enumerate(times, 1)]
    spark.createDataFrame(rows[::-1], SCHEMA).write.parquet(str(tmp_path / "click_log.parquet"))
    found = clicks_jobs.page_transitions(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(f"/{a}", f"/{a + 1}", 1, 1) for a in (1, 2, 3, 4, 5)]


def test_long_gap_sessions_take_no_more_steps(spark, monkeypatch):
    # clicks made up for the test: one user clicks for 20 days without a break, another for three hours around midnight
    rng = random.Random(4)
    seconds = {"a": sorted({rng.randrange(20 * S.DAY) for _ in range(9000)} | set(range(0, 20 * S.DAY, 1500)))}
    seconds["b"] = list(range(S.DAY - 5400, S.DAY + 5400, 600))
    frame = spark.createDataFrame([(u, t) for u in seconds for t in seconds[u]], "user_id string, t long")
    steps, keep = [], S.materialize
    monkeypatch.setattr(S, "materialize", lambda df: steps.append(df) or keep(df))
    found = S.rolling_session_starts(S.gap_sessions(frame, ["user_id"]), ["user_id"])
    expected = set()
    for user in seconds:
        start = seconds[user][0]
        for t in seconds[user]:
            start = t if t - start > 7200 else start
            expected.add((user, t, start))
    assert {(r.user_id, r.t, r.session_start) for r in found.collect()} == expected and len(steps) == 1


def test_seconds_within_the_cap_stay_where_they_are(spark):
    short = spark.range(0, 4000, 1, 4).select(F.col("id").cast("string").alias("user_id"), F.lit(60).cast("long").alias("t"))
    long = spark.range(0, 2 * S.DAY, 1200, 1).select(F.lit("a").alias("user_id"), F.col("id").alias("t"))
    seconds = short.union(long).select("*", F.lit(0).alias("gap_no"), F.when(F.col("user_id") == "a", 0).otherwise(60).cast("long").alias("gap_start"))
    seconds = S.materialize(seconds.withColumn("part", F.spark_partition_id()))
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        found = S.rolling_session_starts(seconds, ["user_id"]).withColumn("now", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 4000 + 144 and len({r.session_start for r in found if r.user_id == "a"}) == 21
    assert all(r.part == r.now for r in found if r.t - r.gap_start <= 7200)


def test_more_clicks_are_shared_among_more_tasks(spark, monkeypatch):
    rows = [stamp(25 * i + k, f"U{k}") for k in range(20) for i in range(70)]
    clicks = clicks_from(spark, rows)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        few = build_model(clicks, rolling=False).seconds.collect()
        monkeypatch.setattr(S, "ROWS_A_TASK", 50)
        many = build_model(clicks, rolling=False).seconds.withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    assert {r[:-1] for r in many} == {tuple(r) for r in few} and len(many) == len(rows)
    assert len({r.part for r in many}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_copies_are_dropped_by_more_tasks_as_the_log_grows(spark, monkeypatch, tmp_path):
    rows = [(k % 600, f"U{k % 7}", "2026-03-01T10:00:00Z", "/p", None, None) for k in range(1200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "click_log.parquet"))
    monkeypatch.setattr(S, "ROWS_A_TASK", 50)
    found = clicks_jobs.load_model(spark, str(tmp_path), rolling=False).clicks.select("click_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.click_id for r in found) == list(range(600))
    assert len({r.part for r in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_seconds_beyond_the_cap_are_shared_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_A_TASK", 100)
    clicks = clicks_from(spark, [stamp(25 * i, f"U{k}") for k in range(40) for i in range(30)])
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        model = build_model(clicks)
    finally:
        spark.conf.set(name, before)
    assert model.sessions.count() == 40 * 6 and model.rolled.count() == 1200
    later = model.rolled.filter(F.col("t") - F.col("gap_start") > 7200).select(F.spark_partition_id()).distinct()
    assert later.count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def _joined(spark, tmp_path, monkeypatch, job):
    """The result of ``job`` over 40 users with 30 clicks each, and in how many parts it is."""
    rows = [(k, u, t, "/p", "web", None) for k, (u, t) in enumerate(stamp(25 * i, f"U{u}") for u in range(40) for i in range(30))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "click_log.parquet"))
    monkeypatch.setattr(S, "ROWS_A_TASK", 100)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        found = job(spark, str(tmp_path)).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    return found, len({r.part for r in found})


def test_clicks_meet_their_seconds_in_more_tasks_as_the_log_grows(spark, monkeypatch, tmp_path):
    found, parts = _joined(spark, tmp_path, monkeypatch, clicks_jobs.click_event_gaps)
    assert len(found) == 1200 and parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    landing = clicks_jobs.landing_pages(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in landing] == [("/p", 240, 40)]


def test_numberings_are_compared_in_more_tasks_as_the_log_grows(spark, monkeypatch, tmp_path):
    found, parts = _joined(spark, tmp_path, monkeypatch, clicks_jobs.session_numbering_diff)
    # 30 clicks in 6 sessions of 5; the one-time cap tells only the first two apart
    assert len(found) == 40 * 20 and parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
