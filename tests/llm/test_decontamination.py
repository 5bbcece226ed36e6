import re

from rows import documents, odd_texts

from runnel.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        for k in range(max(len(other) - window + 1, 1) if other else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == other[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(own), len(hit), len(found)


def test_hits_are_those_of_a_plain_search(spark, tmp_path):
    texts = odd_texts()
    texts[45] = texts[46] = None
    texts = [t if len(t or "") < 5000 else t[:5000] for t in texts]
    items = [(1, texts[0]), (2, " ".join(texts[2].split()[:15]).upper()), (3, "one"), (4, None), (5, ""), (6, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(documents(spark, texts), benchmark, str(tmp_path / "index")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in rows} == {k: expected(t, items) for k, t in enumerate(texts)}
    kept = decontamination.drop_contaminated(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.contaminated}
    assert kept.columns == documents(spark, texts).columns


def test_near_phrases_match_only_with_slop(spark):
    docs = documents(spark, ["alpha beta x gamma delta", "delta gamma beta alpha"])
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    index = decontamination.index_documents(docs)
    found = lambda slop: {r.id for r in decontamination.search_index(index, benchmark, slop=slop).collect() if r["items"]}
    assert found(0) == set()
    assert found(1) == {0}


def test_large_benchmarks_take_several_passes(spark, monkeypatch, tmp_path):
    texts = odd_texts()[:40]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(texts[:20])], "item_id long, text string")
    once = decontamination.contamination(documents(spark, texts), benchmark, str(tmp_path / "a")).collect()
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 2000)
    assert sorted(decontamination.contamination(documents(spark, texts), benchmark, str(tmp_path / "b")).collect()) == sorted(once)


def test_equal_blocks_stay_apart(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 50)  # several passes
    words = " ".join(f"w{k}" for k in range(20))
    one = spark.createDataFrame([(1, words)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", words), ("b", "x " * 90)], "item_id string, text string")
    rows = decontamination.contamination(one.union(one), benchmark, str(tmp_path / "index")).collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in rows] == [(1, 20, 20, 1)] * 2
