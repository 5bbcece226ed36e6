"""Date-part structs ``struct<day, hour, minute, month, second, year>``.

Landed records carry dates as objects of six parts, as text or numbers.
``parts_to_string`` joins them verbatim; ``parts_to_timestamp`` reads them as
integers and builds a real (zone-less) timestamp, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART_NAMES = ("year", "month", "day", "hour", "minute", "second")
SEPARATOR = "-"


def is_date_struct(dtype) -> bool:
    """True for a struct holding exactly the six date-part fields."""
    return isinstance(dtype, StructType) and {f.name for f in dtype.fields} == set(PART_NAMES)


def date_struct_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_date_struct(f.dataType)]


def parts_to_string(struct: Column) -> Column:
    """``year-month-day-hour-minute-second`` with every part verbatim
    (numbers in plain decimal); null if the struct or any part is null."""
    pieces = []
    for i, name in enumerate(PART_NAMES):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(struct.getField(name).cast("string"))
    return F.concat(*pieces)


def _part_number(part: Column) -> Column:
    text = F.regexp_extract(part.cast("string"), r"^\s*([0-9]{1,9})\s*$", 1)
    return F.when(text != "", text.try_cast("int"))


def parts_to_timestamp(struct: Column, century: int = 2000) -> Column:
    """The parts as a TIMESTAMP_NTZ: each read as a decimal integer with
    surrounding white space ignored, years below 100 moved into ``century``;
    null for a missing or unreadable part or a date or time that does not
    exist (month 13, 31 April, hour 24, second 60)."""
    year, month, day, hour, minute, second = (_part_number(struct.getField(n)) for n in PART_NAMES)
    year = F.when(year < 100, year + century).otherwise(year)
    valid = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def date_structs_to_string(df: DataFrame, cols=None) -> DataFrame:
    """Replace each date-part struct column (all of them when ``cols`` is
    None) by its joined string; other columns and their order unchanged."""
    targets = date_struct_columns(df) if cols is None else list(cols)
    return df.withColumns({c: parts_to_string(F.col(c)) for c in targets})


def date_structs_to_timestamp(df: DataFrame, cols=None, century: int = 2000) -> DataFrame:
    """Replace each date-part struct column by its timestamp."""
    targets = date_struct_columns(df) if cols is None else list(cols)
    return df.withColumns({c: parts_to_timestamp(F.col(c), century) for c in targets})
