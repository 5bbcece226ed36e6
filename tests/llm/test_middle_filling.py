import hashlib
import re

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts

from runnel.llm import middle_filling

#: Where units close, by rule; the text before the first cut ends at one of these.
PLAIN = {"character": r"(?s).", "word": r"[^\W_]+", "line": r"\n"}


def expected(key, text, unit):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in range(0, 32, 8))
    closed = [0] + [m.end() for m in re.finditer(PLAIN[unit], text)]
    n = len(closed) - 1
    a, b = sorted([closed[h1 % (n + 1)], closed[h2 % (n + 1)]])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("unit", middle_filling.UNITS)
def test_cuts_match_a_plain_version_and_texts_come_back(spark, unit, monkeypatch):
    texts = odd_texts() + ["a line\nand one\n\n", "𝒳é <P> x", "<M", "<<S", "<P<P", ">", "tab\tno\x00end\n", "ab" * 40_000]
    docs = documents(spark, texts).withColumn("output", F.lit(1)).withColumn("form", F.lit(2))
    docs = docs.unionByName(docs.filter("doc_id % 9 = 0"))
    found = middle_filling.rearrange(docs, F.col("doc_id"), unit=unit)
    found = found.withColumn("restored", middle_filling.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.id, texts[r.id], unit)
        assert r.restored == (texts[r.id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_rows_without_a_key_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (None, None)], "doc_id long, text string")
    found = middle_filling.rearrange(docs, F.col("doc_id")).collect()
    assert [r[1:] for r in found] == [expected(None, t, "character") for t in ("one two", "one two", None)]
    assert middle_filling.rearrange(docs.limit(0), F.col("doc_id")).count() == 0


def test_whole_table(spark, sf0001):
    found = middle_filling.rearranged_documents(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(found) == len(texts)
    for r in found:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id], "character")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id] or "")]
        assert list(r)[1:] == [n, form, prefix, middle, *digests]
