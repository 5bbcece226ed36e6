"""Counting cross pairs by a rank comparison, without forming the pairs.

For non-negative integers, x^y > y^x (exact integers, 0^0 = 1) exactly when
``power_rank(x) > power_rank(y)``, where the rank orders the values
0 < 1 < ... < 6 < 5 < 4 = 2 < 3: beyond the small cases, a smaller base
wins (x^(1/x) falls for x >= 3), and 2 ties with 4 (2^4 = 4^2).  So the
pair count is a sum over ranks of ``nx * (ys with a smaller rank)`` - one
histogram per side and one cumulative count per key, linear in the number
of distinct values; no cross product, no big powers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.operators import ordered as O


def power_rank(v: Column) -> Column:
    """Sort key under which x^y > y^x iff key(x) > key(y), for v >= 0."""
    big = F.when(v <= 1, F.lit(0)).otherwise(F.lit(1))
    fine = F.when(v <= 1, v).when(v == 2, F.lit(-4)).otherwise(-v)
    return F.struct(big.alias("r1"), fine.cast("long").alias("r2"))


def count_power_pairs(
    xs: DataFrame, ys: DataFrame, x: str, y: str, keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Per key, the number of (x, y) pairs (x from ``xs``, y from ``ys``,
    duplicates counted) with x^y > y^x.  Null and negative values must be
    removed beforehand; keys with no pair give no row."""
    keys = list(keys)
    lhs = xs.select(*keys, power_rank(F.col(x)).alias("rk"), F.lit(1).alias("nx"), F.lit(0).alias("ny"))
    rhs = ys.select(*keys, power_rank(F.col(y)).alias("rk"), F.lit(0).alias("nx"), F.lit(1).alias("ny"))
    hist = (
        lhs.unionByName(rhs)
        .groupBy(*keys, "rk")
        .agg(F.sum("nx").cast("long").alias("nx"), F.sum("ny").cast("long").alias("ny"))
        .select(*keys, F.col("rk.r1").alias("r1"), F.col("rk.r2").alias("r2"), "nx", "ny")
    )
    scanned = O.prefix_scan(hist, keys, [F.col("r1").asc(), F.col("r2").asc()], sums=["ny"], buckets=buckets)
    smaller = F.col("cum_ny") - F.col("ny").cast("decimal(38,0)")
    contrib = F.col("nx").cast("decimal(38,0)") * smaller
    agg = F.sum(contrib).alias("_pairs")
    out = scanned.groupBy(*keys).agg(agg) if keys else scanned.agg(agg)
    return out.select(*keys, F.coalesce(F.col("_pairs"), F.lit(0)).cast("long").alias("pairs"))
