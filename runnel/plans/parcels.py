"""Parcel record jobs: landed nested Parquet (``<base>/parcels.parquet``)
and raw JSON Lines (``<base>/parcel_json.parquet`` or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions import dateparts as D
from runnel.sources import json_lines
from runnel.sources import parcel_json as PJ
from runnel.sources.tables import read_table, scratch_path

TIMESTAMP_NAMES = {"START_Time": "start_time", "REGISTED": "registered", "SCHEDULED": "scheduled"}


def date_structs_to_string(spark: SparkSession, base: str) -> DataFrame:
    """Landed records with each date struct replaced by its joined string;
    every row kept, repeated rows included."""
    return D.date_structs_to_string(read_table(spark, base, "parcels"))


def date_structs_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct record_id with the three dates as timestamps
    (repeated rows are whole copies and collapse)."""
    recs = read_table(spark, base, "parcels").dropDuplicates(["record_id"])
    return recs.select(
        "record_id",
        *[D.parts_to_timestamp(F.col(c)).alias(n) for c, n in TIMESTAMP_NAMES.items()],
    )


def read_parcel_json(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line parsed: status ``ok`` or ``malformed`` plus fields.
    Malformed lines are also written, with their line_id, to a quarantine
    table under the session's checkpoint folder."""
    parsed = PJ.parse_records(read_table(spark, base, "parcel_json"))
    return quarantined(parsed, scratch_path(spark, "parcel-quarantine"))


def quarantined(parsed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed rows (``line_id``, ``status``) to ``quarantine_path``
    and return ``parsed`` unchanged."""
    parsed.filter(F.col("status") == PJ.STATUS_MALFORMED).select("line_id", "status").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    return parsed


def typed_records(parsed: DataFrame) -> DataFrame:
    """Well-formed parsed lines as a typed table with real timestamps."""
    ok = parsed.filter(F.col("status") == PJ.STATUS_OK)
    return ok.select(
        "line_id",
        *PJ.TEXT_FIELDS,
        *[D.parts_to_timestamp(F.col(c)).alias(n) for c, n in TIMESTAMP_NAMES.items()],
    )


def run_parcel_table_job(
    spark: SparkSession, parcel_json_path: str, out_dir: str, writers_per_date: int = 1
) -> DataFrame:
    """Load raw parcel lines into ``<out_dir>/records`` (Parquet partitioned
    by scheduled date) and malformed lines into ``<out_dir>/quarantine``.
    Returns the written records."""
    parsed = PJ.parse_records(spark.read.parquet(parcel_json_path))
    parsed.filter(F.col("status") == PJ.STATUS_MALFORMED).select("line_id", "status").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/quarantine")
    records = typed_records(parsed).withColumn("scheduled_date", F.to_date("scheduled"))
    # Cluster rows by date before the partitioned write so each date folder
    # gets a few files, not one per task; with ``writers_per_date`` > 1 a
    # salt spreads a large date (or the null date of unreadable schedules)
    # over several writers.
    salt = F.pmod(F.hash("line_id"), F.lit(writers_per_date))
    records.repartition("scheduled_date", salt).write.mode("errorifexists").option(
        "maxRecordsPerFile", 1_000_000
    ).partitionBy("scheduled_date").parquet(f"{out_dir}/records")
    back = spark.read.parquet(f"{out_dir}/records")
    return back.select("line_id", *PJ.TEXT_FIELDS, "start_time", "registered", "scheduled")


def parcel_json_to_table(spark: SparkSession, base: str) -> DataFrame:
    return run_parcel_table_job(
        spark, f"{base.rstrip('/')}/parcel_json.parquet", scratch_path(spark, "parcel-table")
    )


def json_inferred_schema(spark: SparkSession, base: str) -> DataFrame:
    return PJ.infer_leaf_types(read_table(spark, base, "parcel_json"))


def run_json_dates_job(spark: SparkSession, input_path: str, quarantine_path: str) -> DataFrame:
    """Whole job: read every JSON Lines file under ``input_path``, write
    malformed lines (file_name, line_no, body) to ``quarantine_path`` and
    return the records with their date objects flattened to strings."""
    lines = PJ.read_json_lines(spark, input_path)
    parsed = PJ.parse_records(lines, keep=("file_name", "line_no", "body"))
    parsed.filter(F.col("status") == PJ.STATUS_MALFORMED).select(
        "file_name", "line_no", "body"
    ).write.mode("errorifexists").parquet(quarantine_path)
    ok = parsed.filter(F.col("status") == PJ.STATUS_OK)
    flat = D.date_structs_to_string(ok, PJ.DATE_FIELDS)
    return flat.select(*PJ.RECORD_ORDER)


def json_values_as_written(spark: SparkSession, base: str) -> DataFrame:
    """Every value of every well-formed raw line, as it was written."""
    return json_lines.unfold(read_table(spark, base, "parcel_json"))
