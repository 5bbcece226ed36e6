"""Approximate jobs stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from compare import duck
from runnel.plans import clicks, sequences
from runnel.sources.clicks import valid_clicks


def test_value_quantiles_rank_error(spark, sf001):
    _, rows = duck(sf001, "SELECT family, list(value ORDER BY value) FROM sequences WHERE value IS NOT NULL GROUP BY 1")
    values = dict(rows)
    for r in sequences.approx_value_quantiles(spark, sf001).collect():
        vs = values[r.family]
        n = len(vs)
        assert r.n == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_daily_users_within_five_percent(spark, sf001):
    got = {r.day: r.users_estimate for r in clicks.approx_daily_distinct_users(spark, sf001).collect()}
    exact = {}
    vc = valid_clicks(spark.read.parquet(os.path.join(sf001, "click_log.parquet")))
    for r in vc.groupBy(F.date_from_unix_date(F.floor(F.col("t") / 86400).cast("int")).alias("d")).agg(
        F.countDistinct("user_id").alias("u")
    ).collect():
        exact[r.d] = r.u
    assert set(got) == set(exact)
    for d, u in exact.items():
        assert abs(got[d] - u) <= 0.05 * u
