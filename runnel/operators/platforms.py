"""Validation of HHMM visit times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_hhmm(t: Column) -> Column:
    """True for a non-null HHMM time of day (hour 0-23, minute 0-59)."""
    return t.isNotNull() & (t >= 0) & (F.floor(t / 100) <= 23) & (t % 100 <= 59)
