import pytest
import regex as re
from pyspark.sql import functions as F
from rows import odd_texts

from runnel.llm import fingerprints


def paragraphs(text):
    return {p for p in re.split(fingerprints.PARAGRAPH_END, text or "") if p}


@pytest.fixture(scope="module")
def compared(spark):
    texts = [None if t is None else re.sub(r"(a|i) ", r"\1. ", t) for t in odd_texts()[30:]]
    lines = [f"line {k}" for k in range(3000)]
    texts += ["\n".join(lines), "\n".join(lines[:1500] + ["new"] + lines[1501:]), "\n".join(lines[::-1]), "one", "one\none\n\none", "", None]
    rows = [(k % 7, a, b, "x", "y") for k, (a, b) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    rows += [r[:2] + (r[1],) + r[3:] for r in rows[:5]] + rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, old string, new string, version string, removed string")
    return rows, fingerprints.compare(docs, "old", ["new"]).collect(), docs


def test_differences_are_exact(spark, compared):
    rows, found, _ = compared
    every = sorted(set().union(*[paragraphs(t) for r in rows for t in r[1:3]]))
    hashed = {r.p: r.h for r in spark.createDataFrame([(p,) for p in every], "p string").select("p", F.xxhash64("p").alias("h")).collect()}

    def expected(old, new):
        a, b = paragraphs(old), paragraphs(new)
        near = round(len(a & b) / len(a | b), 9) if a | b else 1.0
        return sorted(hashed[p] for p in a - b), sorted(hashed[p] for p in b - a), near

    got = sorted((r.doc_id, sorted(r.removed_new), sorted(r.added_new), round(r.near_new, 9), r.version, r.removed) for r in found)
    assert got == sorted((r[0], *expected(r[1], r[2]), "x", "y") for r in rows)


def test_equal_texts_have_equal_fingerprints(compared):
    rows, found, docs = compared
    pairs = [(r.fingerprint_old == r.fingerprint_new, r.near_new == 1) for r in found]
    assert all(same == near for same, near in pairs) and sum(same for same, _ in pairs) >= 5
    assert fingerprints.compare(docs.limit(0), "old", ["new"]).count() == 0


def test_different_texts_are_compared_in_one_step(spark, monkeypatch):
    steps, store = [], fingerprints.store
    monkeypatch.setattr(fingerprints, "store", lambda df: steps.append(df) or store(df))
    lines = ["\n".join(f"{side} {k}" for k in range(400)) for side in ("old", "new")]
    row = fingerprints.compare(spark.createDataFrame([(1, *lines)], "id long, old string, new string"), "old", ["new"]).first()
    assert (row.near_new, len(set(row.removed_new)), len(set(row.added_new)), len(steps)) == (0, 400, 400, 1)
