import re

import numpy as np
from rows import documents, odd_texts

from runnel.llm import near_duplicates
from runnel.llm.components import connected_components


def shingles(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else {text or ""}


def test_classes_are_components_of_all_similar_pairs(spark):
    texts = odd_texts()
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}
    assert found == dict(enumerate(root))
    kept = near_duplicates.drop_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_sketches_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(1)
    value = rng.integers(1, 2**63, 900, dtype=np.uint64)
    heavy = rng.integers(1, 6, 900).astype(float)
    agree, similar = [], []
    for k in range(0, 300, 20):
        a, b = np.arange(0, 600), np.arange(k, 600 + k)
        owner = np.repeat([0, 1], 600)
        one, two = near_duplicates.sketches(owner, np.append(value[a], value[b]), np.append(heavy[a], heavy[b]), 2)
        agree.append((one == two).mean())
        both = heavy[k:600].sum()
        similar.append(both / (heavy[a].sum() + heavy[b].sum() - both))
    assert abs(np.mean(agree) - np.mean(similar)) < 0.03


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(50, k) for k in range(51, 80)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 10 for k in range(10, 31)} | {k: 50 for k in range(50, 80)}


def test_sketches_let_every_similar_pair_pass(spark):
    """Sets that differ in just a ninth of their joint size, at every sampling level, and some that differ in more."""
    rng = np.random.default_rng(2)
    rows, expected = [], []
    for size in (1, 9, 90, 900, 1100, 9000, 40_000):
        for changed, similar in ((size // 9, True), (size // 2 + 1, False)):
            value = rng.integers(1, 2**63, size + changed, dtype=np.uint64)
            owner, value = np.repeat([0, 1], size), np.append(value[:size], value[changed:])
            level = np.full(2, max(0, np.ceil(np.log2(size / near_duplicates.BITS))), np.uint64)
            odd, odder = (near_duplicates._odd_sketches(owner, value, level + np.uint64(k)).view(np.int64).tolist() for k in (0, 1))
            row = {}
            for k, side in enumerate("ab"):
                row |= {f"size_{side}": size, f"level_{side}": int(level[k]), f"surplus_{side}": 0.0, f"odd_{side}": odd[k], f"odder_{side}": odder[k]}
            rows.append(row | {"n": len(rows)})
            expected.append(similar)
    found = spark.createDataFrame(rows).withColumn("may", near_duplicates._may_be_similar()).orderBy("n").collect()
    assert [r.may for r in found] == expected
