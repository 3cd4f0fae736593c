"""Tests for the generic (hierarchy-agnostic) operators, against native Spark or brute force."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from branchwise import current_rows
from branchwise.operators.components import find_connected_components
from branchwise.operators.ordered import with_rank, with_running_aggregates
from branchwise.operators.roster import RosterSummary
from branchwise.operators.updates import set_from, set_where, upsert
from tests.support import row_multiset, collect_by_id, make_df, settings

PAIR_SCHEMA = "id bigint, value bigint"


@pytest.fixture
def lopsided(spark):
    """Yield a small DataFrame with a skewed key, disabling coalescing to keep many partitions."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.randrange(60),
            rng.choice([None, -5, 0, 7, 30]),
        )
        for _ in range(400)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_df(spark, "key bigint, step bigint, value bigint", rows)


def test_rank_across_partitions_matches_native_window(lopsided):
    expected_df = lopsided.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("step"))
    )
    assert row_multiset(with_rank(lopsided, ["key"], ["step"], "rank")) == row_multiset(
        expected_df
    )


def test_running_aggregates_across_partitions_match_native_window(lopsided):
    window = Window.partitionBy("key").orderBy(F.desc("step"))
    expected_df = lopsided.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.min("value").over(window),
    )
    actual_df = with_running_aggregates(
        lopsided, ["key"], [F.desc("step")], {"sum": "value"}, {"least": "value"}
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_connected_components_of_long_random_path_and_star(spark):
    path_nodes = random.Random(4).sample(range(10, 400), 300)
    star_nodes = range(1000, 1050)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1049, node) for node in star_nodes),
        (5000, 5000),
    ]
    expected = dict.fromkeys(path_nodes, min(path_nodes)) | dict.fromkeys(
        star_nodes, 1000
    )
    components = collect_by_id(
        find_connected_components(make_df(spark, PAIR_SCHEMA, edges)), "group_id"
    )
    assert components == {
        node: group_id for node, group_id in expected.items() if node != group_id
    }


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_deduplication_keeps_latest_row_even_if_value_is_null(spark, kind):
    rows = [
        (1, 9, 1, 5),
        (2, 9, 1, None),
        (3, 9, 2, 6),
        (3, 9, 2, 6),
        (4, None, 3),
        (5, 9, None),
    ]
    raw_df = make_df(spark, f"row_id bigint, campaign bigint, {PAIR_SCHEMA}", rows)
    current_df = current_rows(raw_df.withColumn("value", F.col("value").cast(kind)))
    assert collect_by_id(current_df, F.col("value").cast("bigint")) == {1: None, 2: 6}
    summary = RosterSummary(raw_df.withColumnRenamed("value", "sponsor_id"))
    reasons = row_multiset(summary.set_aside_rows(), "row_id", "reason")
    assert sorted(reasons) == [(1, "superseded"), (4, "null_key"), (5, "null_key")]


def test_set_where_uses_pre_update_values_and_skips_null_conditions(spark):
    df = make_df(spark, PAIR_SCHEMA, [(1, 2), (4, 3), (5, None)])
    assignments = {"id": F.col("value"), "value": F.col("id")}
    updated_df = set_where(df, F.col("id") < F.col("value"), assignments)
    assert collect_by_id(updated_df, "value") == {2: 1, 4: 3, 5: None}


def test_set_from_copies_null_values_and_inserts_no_rows(spark):
    target_df = make_df(spark, PAIR_SCHEMA, [(1, 10), (2, 20), (None, 30)])
    source_df = make_df(spark, PAIR_SCHEMA, [(1, None), (3, 33), (None, 44)])
    assert collect_by_id(
        set_from(target_df, source_df, ["id"], ["value"]), "value"
    ) == {1: None, 2: 20, None: 30}


def test_set_from_fails_on_duplicate_source_keys(spark):
    target_df = make_df(spark, PAIR_SCHEMA, [(1, 10)])
    source_df = make_df(spark, PAIR_SCHEMA, [(1, 11), (1, 12)])
    with pytest.raises(PySparkException, match="repeats the key 1"):
        set_from(target_df, source_df, ["id"], ["value"]).collect()


def test_upsert_matches_null_keys(spark):
    target_df = make_df(spark, PAIR_SCHEMA, [(None, 1), (2, 2)])
    updates_df = make_df(spark, PAIR_SCHEMA, [(None, 3)])
    merged_df = upsert(target_df, updates_df, ["id"])
    assert collect_by_id(merged_df, "value") == {None: 3, 2: 2}
