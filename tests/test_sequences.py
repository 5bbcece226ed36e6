"""Sequence operators against worked examples and brute-force definitions.

Many random sequences share one DataFrame under different keys, and small
bucket counts force every carry across bucket edges.
"""

import random

import pytest
from pyspark.sql import functions as F

from runnel.operators import sequences as Q

SCHEMA = "seq_id string, idx long, value long"


def frame(spark, seqs):
    rows = []
    for key, values in seqs.items():
        for i, v in enumerate(values):
            rows.append((key, 10 * i + 3, v))
    return spark.createDataFrame(rows, SCHEMA)


def ordered_values(df, key, col="new_pos"):
    return [r.value for r in df.filter(F.col("seq_id") == key).orderBy(col).collect()]


def test_worked_examples(spark):
    df = frame(spark, {"a": [7, 10, 4, 3, 20, 15], "b": [5, 1, 1, 2], "c": [1, 2]})
    got = {r.seq_id: r.value for r in Q.kth_smallest(df, "value", 3, ["seq_id"]).collect()}
    assert got == {"a": 7, "b": 2}
    got2 = {r.seq_id: r.value for r in Q.kth_smallest(df, "value", 2, ["seq_id"]).collect()}
    assert got2["b"] == 1

    runs = frame(spark, {"x": [1, 2, -1, 0, 3, 0, 6], "y": [-3, -1, -2], "z": [2, -2, 2]})
    best = {r.seq_id: (r.total, r.start_pos, r.end_pos) for r in Q.best_run(runs, "value", ["idx"], ["seq_id"], buckets=3).collect()}
    assert best == {"x": (11, 1, 7), "y": (-1, 2, 2), "z": (2, 1, 1)}

    lead = frame(spark, {"p": [16, 17, 4, 3, 5, 2], "q": [5, 5, 1]})
    got = Q.leaders(lead, "value", ["idx"], ["seq_id"], buckets=3)
    assert ordered_values(got, "p", "pos") == [17, 5, 2]
    assert ordered_values(got, "q", "pos") == [5, 5, 1]

    bal = frame(spark, {"s": [1], "t": [1, 1, 1], "u": [0, 0, 0], "v": [1, 2]})
    got = Q.balance_points(bal, "value", ["idx"], ["seq_id"], buckets=2)
    pos = {}
    for r in got.collect():
        pos.setdefault(r.seq_id, []).append(r.pos)
    assert {k: sorted(v) for k, v in pos.items()} == {"s": [1], "t": [2], "u": [1, 2, 3]}

    srt = frame(spark, {"m": [1, 6, 3, 9, 5, 3, 2, 7, 34, 65, 12, 11], "n": [1, 3, 2]})
    got = Q.sort_positions(srt, "value", ["idx"], ["seq_id"], buckets=3)
    assert ordered_values(got, "m") == [1, 2, 3, 3, 5, 6, 7, 9, 11, 12, 34, 65]
    assert [r.new_pos for r in got.filter("seq_id = 'n'").orderBy("idx").collect()] == [1, 3, 2]

    tri = frame(spark, {"w": [0, 1, 2, 2, 1, 0, 0, 2, 0, 1, 1, 0]})
    got = Q.three_way_partition(tri, "value", ["idx"], ["seq_id"], buckets=2)
    assert ordered_values(got, "w") == [0, 0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2]

    zer = frame(spark, {"k": [1, 2, 0, 0, 3, 0, 6], "l": [1, 0, 2, 3, 0, 4, 0, 5]})
    got = Q.move_to_end(zer, "value", ["idx"], ["seq_id"], buckets=2)
    assert ordered_values(got, "k") == [1, 2, 3, 6, 0, 0, 0]
    assert ordered_values(got, "l") == [1, 2, 3, 4, 5, 0, 0, 0]

    blk = frame(spark, {"r": [1, 2, 3, 4, 5, 6, 8, 9], "o": [1, 2, 3]})
    assert ordered_values(Q.reverse_blocks(blk, 5, ["idx"], ["seq_id"], buckets=2), "r") == [5, 4, 3, 2, 1, 9, 8, 6]
    assert ordered_values(Q.reverse_blocks(blk, 1, ["idx"], ["seq_id"], buckets=2), "o") == [1, 2, 3]


def test_grouped_values_with_tie(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (1, "b"), (2, "b"), (3, "b")], "id long, category string")
    got = {r.category: r.id for r in Q.kth_smallest(df, "id", 2, ["category"]).collect()}
    assert got == {"a": 1, "b": 2}


def test_argument_checks(spark):
    df = frame(spark, {"a": [1]})
    with pytest.raises(ValueError):
        Q.kth_smallest(df, "value", 0, ["seq_id"])
    with pytest.raises(ValueError):
        Q.reverse_blocks(df, 0, ["idx"], ["seq_id"])


# Brute-force definitions over Python lists of (idx, value); value may be None.

def bf_positions(rows):
    return {idx: p for p, (idx, _) in enumerate(sorted(rows), start=1)}


def bf_leaders(rows):
    pos = bf_positions(rows)
    kept = [(i, v) for i, v in sorted(rows) if v is not None]
    out = []
    for j, (i, v) in enumerate(kept):
        if all(v >= w for _, w in kept[j + 1:]):
            out.append((i, pos[i]))
    return out


def bf_balance(rows):
    pos = bf_positions(rows)
    kept = [(i, v) for i, v in sorted(rows) if v is not None]
    out = []
    for j, (i, v) in enumerate(kept):
        if sum(w for _, w in kept[:j]) == sum(w for _, w in kept[j + 1:]):
            out.append((i, pos[i]))
    return out


def bf_best_run(rows):
    pos = bf_positions(rows)
    kept = [(i, v) for i, v in sorted(rows) if v is not None]
    best = None
    for a in range(len(kept)):
        total = 0
        for b in range(a, len(kept)):
            total += kept[b][1]
            cand = (total, -pos[kept[a][0]], -pos[kept[b][0]])
            if best is None or cand > best:
                best = cand
    return None if best is None else (best[0], -best[1], -best[2])


def bf_sort(rows):
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    return {i: p for p, (i, _) in enumerate(order, start=1)}


def random_sequences(seed, count=25):
    rnd = random.Random(seed)
    seqs = {}
    for n in range(count):
        size = rnd.choice([0, 1, 2, 3, 5, 8, 13, 40, 120])
        lo, hi = rnd.choice([(0, 2), (-5, 5), (-1000, 1000), (0, 0)])
        rows, idx = [], 0
        for _ in range(size):
            idx += rnd.randint(1, 4)
            v = None if rnd.random() < 0.08 else rnd.randint(lo, hi)
            rows.append((idx, v))
        if rows:
            seqs[f"s{n:03d}"] = rows
    return seqs


def test_random_sequences_match_brute_force(spark):
    seqs = random_sequences(7)
    data = [(k, i, v) for k, rows in seqs.items() for i, v in rows]
    df = spark.createDataFrame(data, SCHEMA)
    keys, order = ["seq_id"], ["idx"]

    got = {}
    for r in Q.leaders(df, "value", order, keys, buckets=5).collect():
        got.setdefault(r.seq_id, []).append((r.idx, r.pos))
    for k, rows in seqs.items():
        assert sorted(got.get(k, [])) == bf_leaders(rows), k

    got = {}
    for r in Q.balance_points(df, "value", order, keys, buckets=5).collect():
        got.setdefault(r.seq_id, []).append((r.idx, r.pos))
    for k, rows in seqs.items():
        assert sorted(got.get(k, [])) == bf_balance(rows), k

    runs = {r.seq_id: (r.total, r.start_pos, r.end_pos) for r in Q.best_run(df, "value", order, keys, buckets=5).collect()}
    for k, rows in seqs.items():
        assert runs.get(k) == bf_best_run(rows), k

    pos = {(r.seq_id, r.idx): r.new_pos for r in Q.sort_positions(df, "value", order, keys, buckets=5).collect()}
    for k, rows in seqs.items():
        for i, p in bf_sort(rows).items():
            assert pos[(k, i)] == p, k

    def ranks(m):
        return F.array(F.struct(F.lit("median").alias("label"), F.ceil(m / 2).alias("k")))

    med = {r.seq_id: (r.m, r.value) for r in Q.order_statistics(df, "value", keys, ranks, buckets=5).collect()}
    for k, rows in seqs.items():
        vals = sorted(v for _, v in rows if v is not None)
        if vals:
            assert med[k] == (len(vals), vals[(len(vals) + 1) // 2 - 1]), k
        else:
            assert k not in med


def test_whole_table_equals_one_key(spark):
    seqs = random_sequences(11, count=12)
    data = [(k, i, v) for k, rows in seqs.items() for i, v in rows]
    df = spark.createDataFrame(data, SCHEMA)
    one = df.withColumn("seq_id_all", F.lit("all"))
    table_order = ["seq_id", "idx"]
    a = sorted((r.seq_id, r.idx, r.pos) for r in Q.leaders(df, "value", table_order, [], buckets=4).collect())
    b = sorted((r.seq_id, r.idx, r.pos) for r in Q.leaders(one, "value", table_order, ["seq_id_all"], buckets=4).collect())
    assert a == b
    ga = Q.best_run(df, "value", table_order, [], buckets=4).collect()
    gb = Q.best_run(one, "value", table_order, ["seq_id_all"], buckets=4).collect()
    assert [(r.total, r.start_pos, r.end_pos) for r in ga] == [(r.total, r.start_pos, r.end_pos) for r in gb]
    rows = sorted(((k, i), v) for k, rs in seqs.items() for i, v in rs)
    flat = [(n, v) for n, (_, v) in enumerate(rows)]
    assert (ga[0].total, ga[0].start_pos, ga[0].end_pos) == bf_best_run(flat)
