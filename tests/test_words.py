import os
import tempfile

from runnel.operators import words as W
from runnel.sources.textfiles import format_counts, read_lines, relative_name, write_counts

LINES = [(1, "human is human"), (2, "this is  it"), (3, ""), (4, "human is human"), (5, "Human human, is")]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_id long, value string")


def test_term_counts(spark):
    df = lines_df(spark)
    per = {r.line_id: r.term_count for r in W.term_count_per_row(df, "value", "human").collect()}
    assert per == {1: 2, 2: 0, 3: 0, 4: 2, 5: 0}
    per = {r.line_id: r.term_count for r in W.term_count_per_row(df, "value", "is").collect()}
    assert per == {1: 1, 2: 1, 3: 0, 4: 1, 5: 1}
    assert W.term_count_total(df, "value", "human").first().total == 4
    assert W.term_count_total(df.limit(0), "value", "human").first().total == 0


def test_word_count_and_per_row(spark):
    df = lines_df(spark)
    counts = {r.word: r["count"] for r in W.word_count(df, "value").collect()}
    assert counts == {"human": 4, "is": 4, "": 2, "this": 1, "it": 1, "Human": 1, "human,": 1}
    per_row = W.word_count_per_row(df, "value", ["line_id"]).collect()
    assert len(per_row) == 12
    assert {(r.word, r["count"]) for r in per_row if r.line_id == 1} == {("human", 2), ("is", 1)}


def test_word_count_by_content(spark):
    rows = W.word_count_by_content(lines_df(spark), "value").collect()
    assert len(rows) == 10
    merged = {(r.line, r.word): r["count"] for r in rows}
    assert merged[("human is human", "human")] == 4


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "line_id long, value string")
    assert {r.word: r["count"] for r in W.word_count(df, "value").collect()} == {"a": 1}
    per = {r.line_id: r.term_count for r in W.term_count_per_row(df, "value", "a").collect()}
    assert per == {1: None, 2: 1}


def test_read_lines_numbers_lines_across_splits(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "sub"))
    big = [f"line {i} " + "x" * (i % 50) for i in range(4000)]
    big[10] = ""
    big[11] = "  "
    big[12] = "tab\there\rcr"
    with open(os.path.join(root, "sub", "big.txt"), "w", newline="") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(root, "small.txt"), "w", newline="") as fh:
        fh.write("one\n\nthree\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_lines(spark, root).select(relative_name("file_name", root).alias("f"), "line_no", "value")
        rows = {(r.f, r.line_no): r.value for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("sub/big.txt", i + 1): v for i, v in enumerate(big)}
    expected.update({("small.txt", 1): "one", ("small.txt", 2): "", ("small.txt", 3): "three"})
    assert rows == expected


def test_write_counts_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "counts")
    counts = W.word_count(lines_df(spark), "value")
    write_counts(counts, out)
    back = {r.value for r in spark.read.option("lineSep", "\n").text(out).collect()}
    assert back == {r.line for r in format_counts(counts).collect()}
    assert "('human', 4)" in back and "('', 2)" in back


def test_heavy_hitters_and_top(spark):
    df = spark.createDataFrame([(i, "a a a b c") for i in range(10)], "line_id long, value string")
    counts = W.word_count(df, "value")
    hh = {r.word: r.count_estimate for r in W.heavy_hitters(counts, 0.3).collect()}
    assert hh == {"a": 30}
    top = [(r.rank, r.word, r["count"]) for r in W.top_words(counts, 2).orderBy("rank").collect()]
    assert top == [(1, "a", 30), (2, "b", 10)]
