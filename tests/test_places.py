import random
from collections import defaultdict

from runnel.operators.intervals import assign_places, peak_concurrency
from runnel.plans import platforms


def peak(intervals):
    return max((sum(a <= t <= b for a, b in intervals) for t, _ in intervals), default=0)


def check(rows):
    """``rows``: key, start, end, place.  No clash, and no more places than needed."""
    by_key = defaultdict(list)
    for key, a, b, place in rows:
        by_key[key].append((a, b, place))
    for intervals in by_key.values():
        assert {p for *_, p in intervals} == set(range(1, peak([x[:2] for x in intervals]) + 1))
        last = {}
        for a, b, place in sorted(intervals):
            assert last.get(place, -1) < a
            last[place] = b


def test_places_match_the_peak_and_never_clash(spark):
    rng = random.Random(2)
    rows = []
    for k in range(700):
        start = rng.randrange(60)
        key = rng.choice(["a", "a", "b", None])
        rows.append((k, key, start, start + rng.choice([0, 0, 1, 5, 20])))
    rows += [(1000 + k, "long chain", 2 * k, 2 * k + k % 2) for k in range(300)]
    rows += [(2000 + k, "at once", 5, 5) for k in range(40)]
    df = spark.createDataFrame(rows, "id long, k string, s int, e int")
    places = {r.id: r.place for r in assign_places(df, "id", "s", "e", ["k"]).collect()}
    assert sorted(places) == sorted(r[0] for r in rows)
    check([(k, s, e, places[i]) for i, k, s, e in rows])
    assert assign_places(df.limit(0), "id", "s", "e", ["k"]).count() == 0


def test_peak_without_keys_over_months(spark):
    rng = random.Random(3)
    rows = [(s, s + rng.choice([0, 60, 86_400 * 40])) for s in (rng.randrange(86_400 * 200) for _ in range(400))]
    rows += [(rows[0][1], rows[0][1] + 5)]
    df = spark.createDataFrame(rows, "s long, e long")
    assert peak_concurrency(df, "s", "e", []).collect()[0].peak == peak(rows)
    assert [tuple(r) for r in peak_concurrency(df.limit(0), "s", "e", []).collect()] == [(0,)]


def test_platforms_of_landed_visits(spark, sf0001):
    found = platforms.platform_assignment(spark, sf0001).collect()
    valid = {r.visit_id for r in platforms.valid_visits(spark, sf0001).collect()}
    assert len(found) == len(valid) and {r.visit_id for r in found} == valid
    check([((r.station, r.service_day), r.arrive, r.depart, r.platform) for r in found])
