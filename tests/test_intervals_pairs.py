import itertools

from runnel.operators.intervals import occupancy, peak_concurrency
from runnel.operators.pairs import count_power_pairs, power_rank
from runnel.operators.platforms import valid_hhmm


def test_peak_examples(spark):
    rows = [("A", s, e) for s, e in zip([900, 940, 950, 1100, 1500, 1800], [910, 1200, 1120, 1130, 1900, 2000])]
    rows += [("B", 900, 1000), ("B", 1000, 1100), ("C", 900, 1000), ("C", 1001, 1100)]
    df = spark.createDataFrame(rows, "station string, start int, stop int")
    got = {r.station: r.peak for r in peak_concurrency(df, "start", "stop", ["station"]).collect()}
    assert got == {"A": 3, "B": 2, "C": 1}


def test_occupancy_matches_containment(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for _ in range(300):
        a = rnd.randint(0, 50)
        rows.append(("k", a, a + rnd.randint(0, 10)))
    df = spark.createDataFrame(rows, "station string, start int, stop int")
    got = {r.at: (r.opens, r.closes, r.present) for r in occupancy(df, "start", "stop", ["station"]).collect()}
    for t, (o, c, p) in got.items():
        assert o == sum(1 for _, a, _ in rows if a == t)
        assert c == sum(1 for _, _, z in rows if z == t)
        assert p == sum(1 for _, a, z in rows if a <= t <= z)


def test_valid_hhmm(spark):
    df = spark.createDataFrame([(0,), (2359,), (2400,), (1275,), (None,), (-5,)], "t int")
    assert [r[0] for r in df.select(valid_hhmm(df.t)).collect()] == [True, True, False, False, False, False]


def test_power_rank_equals_exact_powers(spark):
    values = list(range(0, 41)) + [200, 300, 10**9]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    keys = {r.v: (r.k.r1, r.k.r2) for r in df.select("v", power_rank(df.v).alias("k")).collect()}
    for x, y in itertools.product(range(0, 41), repeat=2):
        assert (x**y > y**x) == (keys[x] > keys[y]), (x, y)
    assert keys[200] > keys[300]


def test_pair_count_examples(spark):
    cases = {1: ([2, 1, 6], [1, 5], 3), 2: ([2], [3, 4], 0), 3: ([3, 3], [2], 2),
             4: ([0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 5], 14), 5: ([200], [300], 1)}
    xs = spark.createDataFrame([(c, x) for c, (a, _, _) in cases.items() for x in a], "case_id long, x long")
    ys = spark.createDataFrame([(c, y) for c, (_, b, _) in cases.items() for y in b], "case_id long, y long")
    got = {r.case_id: r.pairs for r in count_power_pairs(xs, ys, "x", "y", ["case_id"], buckets=3).collect()}
    assert got == {c: n for c, (_, _, n) in cases.items()}
    total = count_power_pairs(xs, ys, "x", "y", [], buckets=2).first().pairs
    all_x = [x for a, _, _ in cases.values() for x in a]
    all_y = [y for _, b, _ in cases.values() for y in b]
    assert total == sum(1 for x in all_x for y in all_y if x**y > y**x)
