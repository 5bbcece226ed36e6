import pytest
from pyspark.sql import functions as F

from runnel.sources import json_lines as JL

# lines broken on purpose
BROKEN = ['{"a":1},"b":{"c":1}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1}],"b":[{}', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},"end":1}', "[1]", "1", "", None, '{"a":', "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1.}',
          '{"a":+1}', '{1:2}', '{"a":"x"5}', '{"a":tru}', '{"a":"\t"}', '{"a":\x015\x01}', "null", '{"a":-}']
SOUND = ['{"a":[1],"b":"no object"}', '{"a":12.50,"b":{"c":"7 \\"5\\" 8"}}', ' {"a" : 1e3 , "a":-0.10}\r', "{}", '{"b":5,"a":"x"}', '{"a":123456789012345678901234567890}', '{"z":[1, 2.50]}']


def test_both_parsers_agree_on_what_a_record_is(spark):
    df = spark.createDataFrame([(b,) for b in BROKEN + SOUND], "body string")
    rows = df.select("body", *[JL.record(F.col("body"), "a string, b struct<c string>", exact=e).alias(f"r{e:d}") for e in (False, True)]).collect()
    sound = {r.body for r in rows if r.r1 is not None}
    assert sound == set(SOUND) == {b for b in BROKEN + SOUND if JL.parse(b) is not None}
    found = {r.body: r.r1 for r in rows}
    assert [found[b].a for b in SOUND] == ['["1"]', "12.50", "-0.10", None, "x", "123456789012345678901234567890", None]
    assert found[SOUND[1]].b.c == '7 "5" 8' and found[SOUND[0]].b is None and found[SOUND[4]].b is None
    # a bare number for a name is not even read without quotes
    assert {r.body for r in rows if r.r0 is not None} == set(SOUND)


def test_values_stay_as_written(spark):
    body = '{"n":12.50,"o":{"x":[1e3,{"y":null},[]],"x":true},"e":{},"s":"\\u00e9 \\ud800"}'
    lines = spark.createDataFrame([(7, "k", body), (8, "k", "[1]"), (9, None, '{"a":"1"}')], "line_id long, pos string, body string")
    found = JL.unfold(lines.withColumnRenamed("pos", "source"), keep=("line_id", "source")).collect()
    assert [tuple(r)[2:] for r in found if r.line_id == 7] == [
        (1, ["n"], "number", "12.50"), (2, ["o", "x", "0"], "number", "1e3"), (3, ["o", "x", "1", "y"], "null", None),
        (4, ["o", "x"], "boolean", "true"), (5, ["s"], "string", "é ?"),
    ]
    assert [tuple(r) for r in found if r.line_id != 7] == [(9, None, 1, ["a"], "string", "1")]


@pytest.mark.parametrize(
    "lines, types, rows",
    [
        (['{"id":1,"v":2,"o":{"b":"2024-01-31","a":1}}', "", "broken", '{"v":2.5,"id":3,"o":{"a":null,"b":"x"},"late":[true]}'],
         "struct<id:bigint,v:double,o:struct<a:bigint,b:string>,late:array<boolean>>", [(1, 2.0, (1, "2024-01-31"), None), (3, 2.5, (None, "x"), [True])]),
        (['{"name":"n","mixed":1,"never":null}', '{"name":"m","mixed":{"a": 1}}'],
         "struct<name:string,mixed:string,never:string>", [("m", '{"a":1}', None), ("n", "1", None)]),
    ],
)
def test_records_of_any_shape(spark, tmp_path, lines, types, rows):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(lines))
    found = JL.read_records(spark, str(tmp_path / "in"), str(tmp_path / "broken"))
    assert found.schema.simpleString() == types
    assert sorted(map(tuple, found.collect()), key=str) == rows
    assert [r.value for r in spark.read.parquet(str(tmp_path / "broken")).collect()] == [x for x in lines if x == "broken"]


def test_no_records(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n[]\n")
    assert JL.read_records(spark, str(tmp_path)).count() == 0
