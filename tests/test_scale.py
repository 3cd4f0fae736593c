"""Scalability tests for skew handling, predicate pushdown and column pruning."""

import re

import pytest
from pyspark.sql import functions as F

from branchwise import Inputs, assign_toplines
from branchwise.functions.campaigns import in_campaign_range
from branchwise.operators.activity import get_campaign_inactives, get_campaign_newcomers
from branchwise.operators.climb import climb
from branchwise.operators.joins import lookup
from branchwise.operators.ordered import global_sort, with_rank
from branchwise.plans.downlines.listings import downline_expand
from branchwise.plans.downlines.sales import hierarchical_sales
from branchwise.sources.tables import PartitionedTable
from branchwise.streaming.ledger import read_deduplicated_orders
from branchwise.streaming.run import StreamSource, StreamRun
from tests.support import data_files, get_physical_plan, settings

ROW_COUNT = 60_000

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
SIMULATED_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def wide(spark):
    """Yield a skewed single-campaign roster in which half the accounts share one sponsor."""
    sponsor_col = F.when(F.col("id") % 2 == 1, 1000).when(
        F.col("id") > 1000, F.col("id") - 1
    )
    with settings(spark, SIMULATED_CLUSTER_SETTINGS):
        yield spark.range(1000, 1000 + ROW_COUNT, numPartitions=16).select(
            F.expr("id div 1000000").alias("campaign"),
            "id",
            sponsor_col.alias("sponsor_id"),
        )


def max_partition_fraction(df):
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas().task
    assert len(partition_ids) == ROW_COUNT
    return partition_ids.value_counts().max() / ROW_COUNT


def test_assign_toplines_splits_skewed_sponsor_key(wide):
    assert max_partition_fraction(assign_toplines(wide)) < 0.1


def test_climb_splits_skewed_sponsor_key(wide):
    assert max_partition_fraction(climb(wide, {}, max_length=2)) < 0.1


def test_lookup_handles_skew_when_table_is_grouped_by_join_key(wide):
    joined_df = lookup(wide, wide.groupBy("sponsor_id").count(), ["sponsor_id"])
    assert max_partition_fraction(joined_df) < 0.1


def test_with_rank_splits_large_group_across_partitions(wide):
    assert max_partition_fraction(with_rank(wide, ["campaign"], ["id"], "rank")) < 0.2


def test_global_sort_splits_ties_across_partitions(wide):
    assert max_partition_fraction(global_sort(wide, "sponsor_id")) < 0.1


def test_large_campaign_is_written_by_many_tasks(spark, wide, tmp_path):
    PartitionedTable(spark, str(tmp_path), wide.schema).replace(wide)
    assert len(data_files(tmp_path)) > 8


@pytest.mark.parametrize(
    ("column", "step"), [("qv", "partial_max_by"), ("status", "1, Partial")]
)
def test_rows_are_partially_deduplicated_before_shuffle(spark, small_dir, column, step):
    plan = get_physical_plan(
        Inputs(spark, small_dir).accounts(column, where=in_campaign_range((1, 2)))
    )
    assert step in plan
    assert re.search(
        rf"ReadSchema: struct<row_id:\w+,campaign:\w+,id:\w+,{column}:[^:]*>", plan
    )


def test_campaign_range_filter_is_pushed_down_to_both_scans(spark, small_dir):
    pushed_filters = re.findall(
        "PushedFilters: .*", get_physical_plan(hierarchical_sales(spark, small_dir))
    )
    for column in ("campaign", "yyyycc"):
        assert any(
            f"LessThanOrEqual({column},201907)" in filters for filters in pushed_filters
        )


@pytest.mark.parametrize(
    ("job", "exchanges"), [(hierarchical_sales, 7), (downline_expand, 4)]
)
def test_flagging_start_nodes_does_not_shuffle_roster(spark, small_dir, job, exchanges):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(re.findall(r"\) Exchange", get_physical_plan(job(spark, small_dir))))
            == exchanges
        )


def test_campaign_close_prunes_order_scans(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    close_args = (inputs.table("account_orders"), inputs.calendar, 201907)
    scan_pattern = r"account_orders.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)"
    ((pushed_filters, _),) = re.findall(
        scan_pattern, get_physical_plan(get_campaign_inactives(*close_args))
    )
    assert "In(campaign, [201906,201907])" in pushed_filters
    (current_filters, _), (history_filters, read_schema) = re.findall(
        scan_pattern, get_physical_plan(get_campaign_newcomers(*close_args))
    )
    assert (
        "EqualTo(campaign,201907)" in current_filters
        and "LessThan(campaign,201907)" in history_filters
    )
    assert read_schema == "struct<account_key:bigint,campaign:bigint>"


def test_micro_batches_use_adaptive_query_execution(spark, small_dir):
    run = StreamRun(spark, small_dir, "trial", None, StreamSource(replay_batches=1))
    plans = []
    run.consume(
        read_deduplicated_orders(run),
        lambda batch_df, _: plans.append(get_physical_plan(batch_df.distinct())),
    )
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]
