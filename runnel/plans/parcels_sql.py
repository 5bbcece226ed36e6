"""DuckDB statements for the parcel jobs, using DuckDB's own
JSON reader instead of Spark's."""

_JOIN = "{c}.year || '-' || {c}.month || '-' || {c}.day || '-' || {c}.hour || '-' || {c}.minute || '-' || {c}.second"

DATE_STRUCTS_TO_STRING = f"""
SELECT record_id, MODEL, CODE, {_JOIN.format(c='START_Time')} AS START_Time, WEIGHT,
       {_JOIN.format(c='REGISTED')} AS REGISTED, TOTAL, {_JOIN.format(c='SCHEDULED')} AS SCHEDULED, PACKAGE
FROM parcels
"""

_NUM = "CASE WHEN regexp_full_match(CAST({p} AS VARCHAR), '\\s*[0-9]{{1,9}}\\s*') THEN trim(CAST({p} AS VARCHAR), ' \t\n\r')::BIGINT END"


def _stamp(c):
    y, mo, d, h, mi, s = (_NUM.format(p=f"{c}.{n}") for n in ("year", "month", "day", "hour", "minute", "second"))
    year = f"(CASE WHEN {y} < 100 THEN {y} + 2000 ELSE {y} END)"
    return (
        f"CASE WHEN {h} <= 23 AND {mi} <= 59 AND {s} <= 59 AND {mo} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= day(last_day(make_date({year}, {mo}, 1))) "
        f"THEN make_timestamp({year}, {mo}, {d}, {h}, {mi}, {s}) END"
    )


DATE_STRUCTS_TO_TIMESTAMP = f"""
SELECT record_id, {_stamp('START_Time')} AS start_time, {_stamp('REGISTED')} AS registered,
       {_stamp('SCHEDULED')} AS scheduled
FROM (SELECT * FROM parcels QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
"""

_OK = "(json_valid(body) AND json_type(body::JSON) = 'OBJECT')"
_PARTS = "struct_pack(day := json_extract_string(body, '$.{c}.day'), hour := json_extract_string(body, '$.{c}.hour'), minute := json_extract_string(body, '$.{c}.minute'), month := json_extract_string(body, '$.{c}.month'), second := json_extract_string(body, '$.{c}.second'), year := json_extract_string(body, '$.{c}.year'))"


def _date(c):
    return f"CASE WHEN json_type(body::JSON, '$.{c}') = 'OBJECT' THEN {_PARTS.format(c=c)} END"


_PARSED = f"""
SELECT line_id, CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
  CASE WHEN ok THEN json_extract_string(body, '$.MODEL') END AS MODEL,
  CASE WHEN ok THEN json_extract_string(body, '$.CODE') END AS CODE,
  CASE WHEN ok THEN json_extract_string(body, '$.WEIGHT') END AS WEIGHT,
  CASE WHEN ok THEN json_extract_string(body, '$.TOTAL') END AS TOTAL,
  CASE WHEN ok THEN json_extract_string(body, '$.PACKAGE') END AS PACKAGE,
  CASE WHEN ok THEN {_date('START_Time')} END AS START_Time,
  CASE WHEN ok THEN {_date('REGISTED')} END AS REGISTED,
  CASE WHEN ok THEN {_date('SCHEDULED')} END AS SCHEDULED
FROM (SELECT *, coalesce(try({_OK}), false) AS ok FROM parcel_json)
"""

READ_PARCEL_JSON = _PARSED

PARCEL_JSON_TO_TABLE = f"""
SELECT line_id, MODEL, CODE, WEIGHT, TOTAL, PACKAGE, {_stamp('START_Time')} AS start_time,
       {_stamp('REGISTED')} AS registered, {_stamp('SCHEDULED')} AS scheduled
FROM ({_PARSED}) WHERE status = 'ok'
"""
