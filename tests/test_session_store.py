import datetime as dt
import random

import pytest

from compare import rows_of
from runnel.operators.sessions import DAY
from runnel.plans import incremental as I

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3, 5)]


def batches(spark):
    """Clicks made up for the test; many arrive days late and change earlier sessions."""
    rng = random.Random(6)
    clicks = [(k, rng.choice("abcd"), rng.randrange(2 * DAY) // 900 * 900, rng.choice(DAYS)) for k in range(400)]
    clicks += [(k, "only once", 50, DAYS[1]) for k in (1000, 1000)]
    frame = spark.createDataFrame(clicks, "click_id long, user_id string, t long, day date")
    return clicks, {day: frame.filter(frame.day == day) for day in DAYS}


def plain(clicks, day):
    """(user, start): (end, clicks) of all clicks up to ``day``."""
    found, last = {}, {}
    for t, user in sorted((t, u) for _, u, t, d in {c[0]: c for c in clicks}.values() if d <= day):
        start, end = last.get(user, (None, None))
        if start is None or t - end > 1800 or t - start > 7200:
            start = t
        last[user] = start, t
        found[user, start] = t, found.get((user, start), (0, 0))[1] + 1
    return found


def seconds(stamp):
    return int(stamp.replace(tzinfo=dt.timezone.utc).timestamp())


def changes(spark, store):
    return rows_of(I.session_changes(spark, store))


def test_changes_and_versions_survive_stops_and_reruns(spark, tmp_path, monkeypatch):
    clicks, by_day = batches(spark)
    store = str(tmp_path / "store")
    for day in DAYS[:3]:
        I.apply_click_batch(spark, by_day[day], store, day)
    so_far = changes(spark, store)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as stopped:  # between the clicks and the changes
        stopped.setattr(I, "session_table", stop)
        with pytest.raises(InterruptedError):
            I.apply_click_batch(spark, by_day[DAYS[3]], store, DAYS[3])
    assert changes(spark, store) == so_far
    I.apply_click_batch(spark, by_day[DAYS[3]], store, DAYS[3])
    whole = changes(spark, store)
    I.apply_click_batch(spark, by_day[DAYS[1]], store, DAYS[1])
    assert changes(spark, store) == whole

    before, expected = {}, set()
    for day in DAYS:
        after = plain(clicks, day)
        version = {(r.user_id, seconds(r.started_at)): (seconds(r.ended_at), r.clicks) for r in I.sessions_after(spark, store, day).collect()}
        assert version == after
        for key in before.keys() | after.keys():
            if before.get(key) != after.get(key):
                kind = "insert" if key not in before else "delete" if key not in after else "update"
                expected.add((day, *key, kind, *after.get(key, before.get(key))))
        before = after
    found = {(r.batch, r.user_id, seconds(r.session_start), r.change, seconds(r.session_end), r.clicks) for r in I.session_changes(spark, store).collect()}
    assert found == expected and {x[3] for x in found} == {"insert", "update", "delete"}


def test_days_taken_in_together_leave_the_same_changes(spark, tmp_path):
    clicks, by_day = batches(spark)
    for day in DAYS:
        I.apply_click_batch(spark, by_day[day], str(tmp_path / "each"), day)
    I.apply_click_batch(spark, by_day[DAYS[0]], str(tmp_path / "joint"), DAYS[0])
    later = by_day[DAYS[1]].unionByName(by_day[DAYS[2]]).unionByName(by_day[DAYS[3]])
    I.apply_click_batches(spark, later, str(tmp_path / "joint"), DAYS[1:])
    assert changes(spark, str(tmp_path / "joint")) == changes(spark, str(tmp_path / "each"))
