import datetime as dt

import pytest
from pyspark.sql import functions as F

from runnel.functions.clicktime import with_event_time

UTC = dt.timezone.utc

CASES = [
    ("2026-03-04T08:00:00Z", dt.datetime(2026, 3, 4, 8, 0, 0, tzinfo=UTC)),
    ("2026-03-04T08:00:00.123Z", dt.datetime(2026, 3, 4, 8, 0, 0, 123000, tzinfo=UTC)),
    ("2026-03-04T08:00:00.1234Z", dt.datetime(2026, 3, 4, 8, 0, 0, 123400, tzinfo=UTC)),
    ("2026-03-04T08:00:00.1234567Z", dt.datetime(2026, 3, 4, 8, 0, 0, 123456, tzinfo=UTC)),
    ("2026-03-04 08:00:00", dt.datetime(2026, 3, 4, 8, 0, 0, tzinfo=UTC)),
    ("2026-03-04T08:00:00+02:00", dt.datetime(2026, 3, 4, 6, 0, 0, tzinfo=UTC)),
    ("2026-03-04T08:00:00-01:30", dt.datetime(2026, 3, 4, 9, 30, 0, tzinfo=UTC)),
    ("2026-03-1T9:00Z", dt.datetime(2026, 3, 1, 9, 0, 0, tzinfo=UTC)),
    ("  2026-03-04T08:00:00Z  ", dt.datetime(2026, 3, 4, 8, 0, 0, tzinfo=UTC)),
    ("2026-02-29T00:00:00Z", None),
    ("2026-02-30T10:00:00Z", None),
    ("2026-13-01T10:00:00Z", None),
    ("2026-03-01T24:00:00Z", None),
    ("2026-03-01T10:60:00Z", None),
    ("2026-03-01T10:00:60Z", None),
    ("2026-03-01T10:00:00+02:75", None),
    ("03/09/2026 10:15", None),
    ("1772000000", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("26-03-01T10:00:00Z", None),
    ("1900-01-01T00:30:00.5-00:45", dt.datetime(1900, 1, 1, 1, 15, 0, 500000, tzinfo=UTC)),
    ("1969-12-31T23:59:59.999999Z", dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)),
    ("2026-03-00T10:00:00Z", None),
    ("2026|03|01|10|00|00||Z", None),
]


def test_event_time_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, s string")
    got = {r.i: r.event_time for r in with_event_time(df, "s").collect()}
    for i, (text, expected) in enumerate(CASES):
        value = got[i]
        if value is not None:
            value = value.replace(tzinfo=UTC)
        assert value == expected, text


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2026-03-04T08:00:00Z",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = with_event_time(df, "s").select(F.unix_seconds("event_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == int(dt.datetime(2026, 3, 4, 8, tzinfo=UTC).timestamp())


@pytest.mark.parametrize("text", ["2026-03-04T08:00:00Z"])
def test_leap_day_accepted_in_leap_year(spark, text):
    df = spark.createDataFrame([("2024-02-29T00:00:00Z",)], "s string")
    assert with_event_time(df, "s").first().event_time is not None


def test_time_is_parsed_once_for_all_its_uses(spark):
    parsed = with_event_time(spark.createDataFrame([("2026-03-04T08:00:00Z",)], "x string"), "x")
    used = parsed.filter("event_time is not null").select("event_time", F.unix_seconds("event_time").alias("t"))
    plan = used._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("timestamp_micros") + plan.count("microstotimestamp") == 1 and used.first().t == 1772611200
