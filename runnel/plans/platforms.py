"""Platform occupancy jobs over ``<base>/platform_visits.parquet``.

A visit occupies the closed interval [arrive, depart] of its service day;
times are HHMM, so within a day they order like the clock.  Invalid visits
(null or impossible times, departure before arrival) are excluded and can be
written to a quarantine table with their visit_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.intervals import assign_places, occupancy, peak_concurrency
from runnel.operators.platforms import valid_hhmm
from runnel.sources.tables import materialize, read_table, scratch_path

STATION_DAY = ["station", "service_day"]


def _visits(spark: SparkSession, base: str) -> DataFrame:
    v = read_table(spark, base, "platform_visits").dropDuplicates(["visit_id"])
    ok = valid_hhmm(F.col("arrive")) & valid_hhmm(F.col("depart")) & (F.col("depart") >= F.col("arrive"))
    return v.withColumn("valid", F.coalesce(ok, F.lit(False)))


def valid_visits(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Distinct valid visits; invalid ones go to ``quarantine_path`` if given."""
    v = _visits(spark, base)
    if quarantine_path:
        v.filter(~F.col("valid")).select("visit_id", "station", "service_day", "arrive", "depart").write.mode(
            "errorifexists"
        ).parquet(quarantine_path)
    return v.filter(F.col("valid")).drop("valid")


def peak_platforms(spark: SparkSession, base: str) -> DataFrame:
    """Platforms each station needs per day: the most visits present at once."""
    visits = valid_visits(spark, base, scratch_path(spark, "visit-quarantine"))
    return peak_concurrency(visits, "arrive", "depart", STATION_DAY, "peak")


def peak_platforms_global(spark: SparkSession, base: str) -> DataFrame:
    """The most visits present at one instant anywhere; 0 if none is valid.
    Days never overlap, so the sweep is keyed by day."""
    per_day = peak_concurrency(valid_visits(spark, base), "arrive", "depart", ["service_day"], "peak")
    return per_day.agg(F.coalesce(F.max("peak"), F.lit(0)).cast("long").alias("peak"))


def platform_occupancy_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per station, day and arrival or departure time: arrivals, departures
    and visits present."""
    occ = occupancy(valid_visits(spark, base), "arrive", "depart", STATION_DAY)
    return occ.select(
        *STATION_DAY,
        F.col("at").cast("int").alias("at_time"),
        F.col("opens").alias("arrivals"),
        F.col("closes").alias("departures"),
        "present",
    )


def platform_assignment(spark: SparkSession, base: str) -> DataFrame:
    """A platform for every valid visit, so that no two visits clash and each station
    uses the fewest platforms each day."""
    visits = materialize(valid_visits(spark, base, scratch_path(spark, "visit-quarantine")))
    places = assign_places(visits, "visit_id", "arrive", "depart", STATION_DAY, "platform")
    return visits.select("visit_id", *STATION_DAY, "arrive", "depart").join(places, "visit_id")
