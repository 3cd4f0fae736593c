"""Test that high-fanout joins are spread across tasks without dropping or duplicating rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from branchwise.operators import fanout
from branchwise.operators.downlines import resolve_downline_requests
from branchwise.operators.sales import join_sales
from tests.support import row_multiset, make_df, roster, settings


def partition_sizes(df):
    return list(row_multiset(df, F.spark_partition_id()).values())


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skew_join_matches_inner_join_for_any_tile_shape(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(fanout, "TILE_ROWS", 400)
    sizes_by_key = {
        1: (70, 70),
        2: (1, 900),
        3: (200, 33),
        4: (3, 2),
        5: (0, 50),
        None: (40, 40),
    }
    left_rows, right_rows = (
        [
            (key, n % 25)
            for key, sizes in sizes_by_key.items()
            for n in range(sizes[side])
        ]
        for side in (0, 1)
    )
    left_df = make_df(spark, "key bigint, a int", left_rows)
    right_df = make_df(spark, "key bigint, b int", right_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = row_multiset(fanout.skew_join(left_df, right_df, ["key"]))
    assert actual == Counter(
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    )


def test_requests_for_same_large_downline_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(fanout, "TILE_ROWS", 2500)
    accounts_df = roster(
        spark, {account: account // 2 or None for account in range(1, 301)}
    )
    requests = [(request_id, 1, 201901, None) for request_id in range(200)]
    schema = "request_id bigint, start_id bigint, campaign bigint, max_level int"
    sizes = partition_sizes(
        resolve_downline_requests(accounts_df, make_df(spark, schema, requests))
    )
    assert sum(sizes) == 300 * 200 and max(sizes) < 0.25 * sum(sizes)


def test_sales_join_on_skewed_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(fanout, "TILE_ROWS", 2500)
    schema = "id bigint, campaign bigint, account_key bigint"
    accounts_df = make_df(
        spark, schema, [(account_id, 1, 5) for account_id in range(250)]
    ).coalesce(1)
    sizes = partition_sizes(join_sales(accounts_df, accounts_df.drop("id")))
    assert sum(sizes) == 250 * 250 and max(sizes) < 0.25 * sum(sizes)
