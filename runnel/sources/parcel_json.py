"""Raw JSON Lines parcel records: parsing, quarantine and schema inference.

A body is *well-formed* when it is exactly one JSON object.  Text fields are read
as strings (a number as it was written) and the date objects as structs of six
text parts.  Malformed lines keep their ``line_id`` for quarantine.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.json_lines import parse, record, values

TEXT_FIELDS = ("MODEL", "CODE", "WEIGHT", "TOTAL", "PACKAGE")
DATE_FIELDS = ("START_Time", "REGISTED", "SCHEDULED")
RECORD_ORDER = ("MODEL", "CODE", "START_Time", "WEIGHT", "REGISTED", "TOTAL", "SCHEDULED", "PACKAGE")
DATE_PARTS_TEXT = "struct<day:string,hour:string,minute:string,month:string,second:string,year:string>"

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"


def parse_records(lines: DataFrame, body: str = "body", keep=("line_id",)) -> DataFrame:
    """``keep`` columns, ``status`` and the record fields of each line.

    Text fields are strings; date fields are structs of six text parts,
    null when the object is null or missing.  All parsed columns are null
    for malformed lines.
    """
    fields = ", ".join([*(f"{name} string" for name in TEXT_FIELDS), *(f"{name} {DATE_PARTS_TEXT}" for name in DATE_FIELDS)])
    parsed = lines.select(*keep, record(F.col(body), fields, exact=True).alias("_r"))
    status = F.when(F.col("_r").isNotNull(), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_MALFORMED))
    return parsed.select(*keep, status.alias("status"), "_r.*")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every JSON Lines file under ``path`` as ``file_name,
    line_no, body`` (line feeds only separate lines)."""
    from runnel.sources.textfiles import read_lines

    return read_lines(spark, path).withColumnRenamed("value", "body")


def _kind_batches(batches):
    """The distinct paths and kinds of value in each batch."""
    for batch in batches:
        seen = set()
        for body in batch.column("body").to_pylist():
            inside = None
            for path, kind, text in values(parse(body) or []):
                if inside is not None and path[: len(inside)] == inside:
                    continue  # an array is a value as a whole
                inside = path if kind == "array" else None
                if path:
                    if kind == "number":
                        kind = "integer" if re.fullmatch("-?[0-9]+", text) else "fraction"
                    seen.add((".".join(path), kind))
        yield pa.RecordBatch.from_pylist([{"path": p, "kind": k} for p, k in sorted(seen)], pa.schema([("path", pa.string()), ("kind", pa.string())]))


def infer_leaf_types(lines: DataFrame, body: str = "body") -> DataFrame:
    """One row per leaf field path of the well-formed bodies: ``path``
    (names joined by '.') and ``type``.

    'bigint' when every non-null value is an integer number, 'double' when
    all are numbers and some are not integers, 'boolean' when all are
    booleans, otherwise 'string' (mixed kinds, arrays, text, or never
    non-null).  A path seen both as an object and as a value is 'string' and
    its children are dropped.  One pass over the lines finds what kinds each path has.
    """
    seen = lines.select(F.col(body).alias("body")).mapInArrow(_kind_batches, "path string, kind string")
    per_path = seen.groupBy("path").agg(F.collect_set("kind").alias("kinds"))
    kinds_col = F.col("kinds")
    values = F.array_except(kinds_col, F.array(F.lit("object"), F.lit("null")))
    typed = per_path.select(
        "path",
        F.when(_has(kinds_col, "object") & (F.size(values) == 0), F.lit(None))
        .when(_has(kinds_col, "object"), F.lit("string"))
        .when(F.size(values) == 0, F.lit("string"))
        .when(F.array_sort(values) == F.array(F.lit("integer")), F.lit("bigint"))
        .when(
            F.size(F.array_except(values, F.array(F.lit("integer"), F.lit("fraction")))) == 0,
            F.lit("double"),
        )
        .when(F.array_sort(values) == F.array(F.lit("boolean")), F.lit("boolean"))
        .otherwise(F.lit("string"))
        .alias("type"),
        _has(kinds_col, "object").alias("_obj"),
    )
    leaves = typed.filter(F.col("type").isNotNull())
    conflicted = typed.filter(F.col("_obj") & F.col("type").isNotNull()).select(
        F.col("path").alias("_anc")
    )
    parts = F.split(F.col("path"), r"\.")
    ancestors = F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), ".")
        ),
    ).otherwise(F.array().cast("array<string>"))
    blocked = leaves.select("path", F.explode(ancestors).alias("_anc")).join(
        conflicted, "_anc", "left_semi"
    )
    return leaves.join(blocked.select("path"), "path", "left_anti").select("path", "type")


def _has(kinds: Column, kind: str) -> Column:
    return F.array_contains(kinds, kind)
