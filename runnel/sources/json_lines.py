"""JSON Lines of any record shape: as a typed table, or value by value as written.

A line is a record if it is exactly one JSON object (RFC 8259), with white space
around it at most.  Spark's parser stops after the first value and rewrites numbers,
so :func:`record` reads a line as the first element of an array, where nothing but the
line's end may follow it, and can turn its numbers to text first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BROKEN, _END = "_broken_line", "_end_of_line"
#: Strings, and numbers that are not the name of a field.
_TOKEN = r'("(?:[^"\\]++|\\.)*+")|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![ \t\r\n]*+:)'
#: Never part of valid JSON.
_OPEN, _CLOSE = "\x01", "\x02"


def numbers_as_text(body: Column) -> Column:
    """``body`` with quotes around each number, so that it is read as it was written.
    What was invalid stays so."""
    marked = F.regexp_replace(body, _TOKEN, f"$1{_OPEN}$2{_CLOSE}")
    numbers = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.when(~body.rlike(f"[{_OPEN}{_CLOSE}]"), F.translate(numbers, _OPEN + _CLOSE, '""'))


def record(body: Column, fields: str, exact: bool = False) -> Column:
    """The ``fields`` (a schema in DDL) of a record, null if ``body`` is none.  With
    ``exact``, numbers read as text stay as written, and those in an object or array
    that is read as text get quotes.  Of a repeated name the last counts."""
    inside = numbers_as_text(body) if exact else body
    end = F.xxhash64(body).cast("string")
    line = F.concat(F.lit("["), inside, F.lit(f',{{"{_END}":"'), end, F.lit('"}]'))
    parts = F.from_json(line, f"array<struct<{fields}, {_END} string>>", STRICT)
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1))[_END] == end)
    return F.when(whole, F.get(parts, F.lit(0)).dropFields(_END))


def read_records(spark: SparkSession, path: str, broken_path: str | None = None) -> DataFrame:
    """The records of all files under ``path`` as a table whose columns and types are
    found from the data, in one pass over all lines before the one that reads them.

    A field is bigint if it holds only integers, double if some of its numbers are
    not; objects are structs and arrays arrays; mixed kinds, and fields that are never
    set, are text.  Columns stand in the order of the first record, others after them
    by name.  Lines that are no record go to ``broken_path`` with their file's name, if
    given; blank ones are passed over.  Names that differ only in case need
    ``spark.sql.caseSensitive``."""
    found = spark.read.options(**STRICT, columnNameOfCorruptRecord=_BROKEN).json(path).schema
    fields = {f.name: f for f in found if f.name != _BROKEN}
    lines = spark.read.text(path).filter(F.trim("value") != "")
    if not fields:
        return spark.createDataFrame([], StructType())
    ddl = StructType(list(fields.values())).toDDL()
    parsed = lines.select("value", F.col("_metadata.file_path").alias("file"), record(F.col("value"), ddl).alias("record"))
    if broken_path:
        parsed.filter("record is null").select("file", "value").write.mode("errorifexists").parquet(broken_path)
    records = parsed.filter("record is not null")
    first = records.select(F.json_object_keys("value")).first()
    order = dict.fromkeys([*(first[0] if first else []), *sorted(fields)])
    return records.select(*[F.col("record").getField(name).alias(name) for name in order if name in fields])


class _Number(str):
    """A number's characters."""


class _Fields(list):
    """The fields of an object, repeated names included."""


def _reject(constant: str):
    raise ValueError(constant)


_PARSER = json.JSONDecoder(object_pairs_hook=_Fields, parse_int=_Number, parse_float=_Number, parse_constant=_reject)


def parse(body: str | None) -> _Fields | None:
    """The fields of a record, or None if ``body`` is none."""
    try:
        value = _PARSER.decode(body) if body else None
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, _Fields) else None


def _text(value: str) -> str:
    return value.encode("utf-8", "replace").decode()


def values(fields: _Fields) -> Iterator[tuple[list[str], str, str | None]]:
    """Path, kind and text of each value in the order of writing.  Objects and arrays
    come before what they hold, without a text."""
    waiting: list = [([], fields)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Fields):
            yield path, "object", None
            waiting += [([*path, _text(name)], inner) for name, inner in reversed(value)]
        elif isinstance(value, list):
            yield path, "array", None
            waiting += [([*path, str(k)], value[k]) for k in reversed(range(len(value)))]
        elif isinstance(value, _Number):
            yield path, "number", str(value)
        elif isinstance(value, str):
            yield path, "string", _text(value)
        else:
            yield path, "null" if value is None else "boolean", None if value is None else str(value).lower()


def unfold(lines: DataFrame, body: str = "body", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per string, number, boolean or null in each record: the ``keep`` columns,
    ``pos`` (from 1, in the order of writing), ``path`` (names from the outermost in,
    and positions in arrays from 0), ``kind`` and ``value`` as written, with a string's
    escapes resolved.  Of repeated names every one gives its values."""
    rows = lines.select(*keep, F.col(body).alias("_body"))

    def unfolded(batches):
        for batch in batches:
            source, found = [], []
            for k, text in enumerate(batch.column("_body").to_pylist()):
                fields = parse(text)
                leaves = [] if fields is None else [v for v in values(fields) if v[1] not in ("object", "array")]
                source += [k] * len(leaves)
                found += [(pos, *leaf) for pos, leaf in enumerate(leaves, 1)]
            pos, path, kind, value = zip(*found) if found else ((),) * 4
            columns = [pa.array(pos, pa.int64()), pa.array(path, pa.list_(pa.string())), pa.array(kind, pa.string()), pa.array(value, pa.string())]
            kept = batch.select(list(keep)).take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*keep, "pos", "path", "kind", "value"])

    schema = StructType(rows.drop("_body").schema.fields).toDDL()
    return rows.mapInArrow(unfolded, f"{schema}, pos long, path array<string>, kind string, value string")
