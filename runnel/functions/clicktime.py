"""Parsing of loosely formatted event-time text into UTC instants.

Accepted text, after surrounding white space is dropped::

    YYYY-M[M]-D[D]('T'|' ')h[h]:m[m][:s[s][.fraction]][Z|+hh:mm|-hh:mm]

A missing zone means UTC.  The parts must name a real date and time
(no month 13, no 30 February, no hour 24, no second 60).  Anything else -
epoch numbers, other date orders, empty text, ``N/A`` - is invalid and
parses to null.  The whole parse is a handful of JVM-side expressions, so it
stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction,
# 8 zone ('Z', '+hh:mm', '-hh:mm' or empty).
CLICK_TIME_PATTERN = (
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2})"
    r"(?::(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\s*$"
)


def _parts(text: Column) -> Column:
    """The eight pattern groups as an array, from one regex pass: the text is
    rewritten to ``year|month|day|hour|minute|second|fraction|zone`` and
    split; text that does not match the pattern gives null."""
    joined = F.regexp_replace(text, CLICK_TIME_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8")
    return F.when(text.rlike(CLICK_TIME_PATTERN), F.split(joined, r"\|", -1))


def parse_event_time(text: Column) -> Column:
    """Return the UTC instant (TimestampType) named by ``text``, or null.

    The fraction is kept to the microsecond; digits beyond six are dropped.
    For tables, prefer :func:`with_event_time`, which runs the regex once.
    """
    return event_time_from_parts(_parts(text))


def with_event_time(df: DataFrame, text_col: str, out: str = "event_time") -> DataFrame:
    """``df`` plus ``out``, the instant named by ``text_col``.

    The pattern groups and then the instant each come out of a one-element
    generator, so both are computed once per row: Spark does not push filters
    on generated columns below the generator, so later uses of ``out`` cannot
    inline (and repeat) the parse the way they would through a plain projection.
    """
    cols = [F.col(c) for c in df.columns]
    staged = df.select(*cols, F.inline(F.array(F.struct(_parts(F.col(text_col)).alias("_time_parts")))))
    return staged.select(*cols, F.inline(F.array(F.struct(event_time_from_parts(F.col("_time_parts")).alias(out)))))


def event_time_from_parts(p: Column) -> Column:
    """The instant named by the eight groups of :data:`CLICK_TIME_PATTERN`.

    Only the date needs a calendar; the rest is counted in whole numbers."""
    days = F.unix_date(F.concat_ws("-", p[0], p[1], p[2]).try_cast("date")).cast("long")
    hour, minute = (p[i].try_cast("int") for i in (3, 4))
    second = F.when(p[5] == "", 0).otherwise(p[5].try_cast("int"))
    micros = F.when(p[6] == "", 0).otherwise(F.rpad(F.substring(p[6], 1, 6), 6, "0").try_cast("int"))
    zone = p[7]
    zone_minutes = F.when(F.length(zone) < 2, 0).otherwise(
        F.when(zone.startswith("-"), -1).otherwise(1) * (F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int"))
    )
    zone_ok = (F.length(zone) < 2) | (F.substring(zone, 5, 2) <= "59")
    seconds = ((days * 24 + hour) * 60 + minute - zone_minutes) * 60 + second
    return F.when((hour <= 23) & (minute <= 59) & (second <= 59) & zone_ok, F.timestamp_micros(seconds * 1_000_000 + micros))


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a TimestampType instant, fraction truncated (floor)."""
    return F.unix_seconds(ts)


def ntz_whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a TIMESTAMP_NTZ wall time, independent of session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(1_000_000)).cast("long")
