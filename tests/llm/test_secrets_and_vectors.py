import hashlib
import re

import numpy as np
from pyspark.sql import functions as F
from rows import documents, odd_texts

from runnel.llm import embedding_duplicates, secret_scan

# credentials made up for the test
LIVE = "token = 'Zz9Zz8Zz7Zz6Zz5Zz4'"
SHARED = "password: examplepassword1"


def test_shared_values_are_examples(spark):
    texts = [f"é {SHARED} x" for _ in range(3)] + [f"a {LIVE} b", "secret: token: short", "AKIAABCDEFGH1234567 " + "ab12" * 5, None, ""]
    docs = documents(spark, texts)
    spans = {r.id: [(s.kind, s.first, s.end, s.owners, s.live) for s in r.spans] for r in secret_scan.scan(docs, F.col("doc_id"), F.col("source")).collect()}
    assert spans[0] == [("assign", 2, 28, 3, False)]
    assert spans[3] == [("assign", 2, 2 + len(LIVE) - 1, 1, True)]
    assert spans[4] == spans[6] == spans[7] == []
    assert [s[0] for s in spans[5]] == ["access", "hex"]
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0].text == texts[0] and clean[6].text is None
    assert clean[3].text == "a token = '<secret>' b" and clean[3].n_chars == len(clean[3].text)
    assert clean[5].text == "<secret> <secret>"


def test_links_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CHUNK", 20)
    monkeypatch.setattr(embedding_duplicates, "_SLICE", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 40))
    vectors = [(centres[k % 6] + rng.normal(size=40) * rng.choice([0, 0.1, 0.3, 1])).tolist() for k in range(150)]
    rows = [(k, v, None if k % 29 == 0 else k % 2) for k, v in enumerate(vectors)]
    rows += [(150, None, 1), (151, [0.0] * 40, 1), (152, [float("nan")] * 40, 1), (153, [None] * 40, 1), (154, [1.0], 1), (155, [], 1)]
    found = embedding_duplicates.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([-k if r[2] is None else 1 + r[2] for k, r in enumerate(rows[:150])])
    linked = (unit @ unit.T >= embedding_duplicates.COSINE) & (label[:, None] == label) & (label > 0)
    np.fill_diagonal(linked, False)
    root = np.arange(150)
    for _ in range(150):
        root = np.minimum(root, np.where(linked, root, 999).min(axis=1))
    expected = {k: (int(linked[k].sum()), int(root[k])) for k in range(150)} | {k: (0, k) for k in range(150, 156)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
