import datetime as dt

from pyspark.sql import functions as F

from runnel.functions import dateparts as D
from runnel.sources import parcel_json as PJ

TEXT = "struct<day:string,hour:string,minute:string,month:string,second:string,year:string>"
NUM = "struct<day:bigint,hour:bigint,minute:bigint,month:bigint,second:bigint,year:bigint>"


def test_date_strings_and_timestamps(spark):
    df = spark.createDataFrame(
        [
            (1, ("05", "08", "30", "08", "30", "21"), (5, 8, 30, 8, 30, 21)),
            (2, ("05", "08", "30", "13", "30", "21"), (31, 8, 30, 4, 30, 2021)),
            (3, (" 5", "8", "30", "8", "30", "2021"), None),
            (4, ("05", None, "30", "08", "30", "21"), (29, 24, 0, 2, 0, 24)),
        ],
        f"id long, s {TEXT}, n {NUM}",
    )
    out = D.date_structs_to_string(df).orderBy("id").collect()
    assert [r.s for r in out] == ["21-08-05-08-30-30", "21-13-05-08-30-30", "2021-8- 5-8-30-30", None]
    assert [r.n for r in out] == ["21-8-5-8-30-30", "2021-4-31-8-30-30", None, "24-2-29-24-0-0"]
    ts = D.date_structs_to_timestamp(df).orderBy("id").collect()
    assert [r.s for r in ts] == [dt.datetime(2021, 8, 5, 8, 30, 30), None, dt.datetime(2021, 8, 5, 8, 30, 30), None]
    assert [r.n for r in ts] == [dt.datetime(2021, 8, 5, 8, 30, 30), None, None, None]


def test_parse_records_and_malformed(spark):
    bodies = [
        '{"MODEL":"abc","CODE":"CODE1","START_Time":{"day":"05","hour":"08","minute":"30","month":"08","second":"30","year":"21"},"WEIGHT":"231","TOTAL":1,"SCHEDULED":{"day":5,"hour":8,"minute":30,"month":8,"second":30,"year":21},"PACKAGE":"CAR","EXTRA":1}',
        '{"MODEL":null,"START_Time":null}',
        '[{"MODEL":"x"}]',
        '{"MODEL":"x"',
        "",
        '{MODEL: "x"}',
    ]
    df = spark.createDataFrame(list(enumerate(bodies, start=1)), "line_id long, body string")
    out = {r.line_id: r for r in PJ.parse_records(df).collect()}
    assert [out[i].status for i in range(1, 7)] == ["ok", "ok", "malformed", "malformed", "malformed", "malformed"]
    first = out[1]
    assert (first.MODEL, first.TOTAL, first.PACKAGE) == ("abc", "1", "CAR")
    assert first.SCHEDULED.day == "5" and first.START_Time.day == "05" and first.REGISTED is None
    assert out[2].MODEL is None and out[2].START_Time is None
    assert out[3].MODEL is None


def test_inferred_leaf_types(spark):
    bodies = [
        '{"a": 1, "b": 1.5, "c": true, "d": "x", "o": {"p": 1, "q": null}, "m": 1}',
        '{"a": 2, "b": 2, "c": false, "d": 3, "o": {"p": 2}, "m": {"z": 1}, "n": null}',
        "not json",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.path: r.type for r in PJ.infer_leaf_types(df).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "o.p": "bigint",
                   "o.q": "string", "m": "string", "n": "string"}


def test_struct_columns_detected(spark):
    df = spark.createDataFrame([(1, None)], f"id long, s {TEXT}")
    assert D.date_struct_columns(df) == ["s"]
    assert D.date_structs_to_string(df).schema["s"].dataType.simpleString() == "string"
    assert df.select(F.col("id")).count() == 1


def test_a_line_is_exactly_one_object(spark):
    # lines broken on purpose
    bad = ['{"MODEL":"a"}{"MODEL":"b"}', '{"MODEL":"a"} x}', '{"MODEL":"a"},"x":{"b":1}', "[1]", "1", "", None, '{"MODEL":']
    lines = spark.createDataFrame(list(enumerate(['{"MODEL":"a"}', ' {"MODEL" : "a"} ', *bad])), "line_id long, body string")
    status = {r.line_id: r.status for r in PJ.parse_records(lines).collect()}
    assert status == {0: "ok", 1: "ok"} | {k: "malformed" for k in range(2, 2 + len(bad))}


def test_leaves_are_found_at_any_depth(spark):
    body = '{"a":' * 70 + "1" + "}" * 70
    found = PJ.infer_leaf_types(spark.createDataFrame([(body,)], "body string")).collect()
    assert [tuple(r) for r in found] == [(".".join("a" * 70), "bigint")]
