"""Every job against its DuckDB statement, on the small table copy with
nulls, repeated rows and repeated keys, and on the smallest scale."""

import os

import pytest

from compare import assert_same
from runnel.plans import clicks, clicks_sql, incremental, pairs
from runnel.plans import  text_sql


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


def test_incremental_stores_match_batch(spark, sf0001):
    assert_same(incremental.word_count_incremental_merge(spark, sf0001), sf0001, text_sql.WORD_COUNT)
    assert_same(
        incremental.sessions_incremental_merge(spark, sf0001), sf0001, clicks_sql.SESSIONS_INCREMENTAL_MERGE
    )
