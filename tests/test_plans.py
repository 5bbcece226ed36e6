"""Plan shape: no Python evaluation, no cartesian products, and whole-table
windows only over bounded summaries."""

import pytest

from runnel.plans import clicks, pairs, sequences


def test_parquet_scan_prunes_columns(spark, sf0001):
    plan = sequences.kth_smallest(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq_id:string,value:bigint>" in plan


def test_small_k_uses_group_limit(spark, sf0001):
    plan = sequences.kth_smallest(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
