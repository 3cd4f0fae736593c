"""Aggregate direct sales by downline level, optionally reading from an external warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import total
from branchwise.functions.campaigns import in_campaigns, in_campaign_range
from branchwise.inputs import Inputs
from branchwise.operators.downlines import ANY_LEVEL, Downlines
from branchwise.operators.fanout import skew_join
from branchwise.operators.joins import lookup
from branchwise.operators.roster import list_campaign_codes
from branchwise.operators.sales import with_sales_total
from branchwise.plans.downlines.starts import (
    report_cyclic_starts,
    resolve_roster_and_starts,
)
from branchwise.rules import REPORT_RANGE
from branchwise.scratch import spool
from branchwise.sources.warehouse import Warehouse

_DOWNLINE_KEY = ["campaign", "root_id"]
_METRIC_COLUMNS = ["level", "account_count", "selling_accounts", "qv_dtc"]


def downline_level_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    start_ids: Sequence[int] | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
    max_level: int | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count members and sum direct sales at each level of each requested downline.

    By default, return one row per ``request_id`` and level, using the request's campaign and depth.
    If ``start_ids`` is set, return one row per ``campaign`` in the range, ``root_id`` and level up
    to ``max_level``. Sales for a key shared by several members are counted for each member.

    If ``warehouse`` is set, only the members' sales are fetched, each row once. Start accounts with
    a cycle within their depth limit are written to ``cyclic_starts`` and fail a ``strict`` run.
    """
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster("sponsor_id", "account_key")
    if start_ids is None:
        requests = _load_requests(inputs)
        campaign_filter = in_campaigns(
            list_campaign_codes(requests.withColumnRenamed("root_id", "id"))
        )
        members, cyclic_starts = _get_requested_downlines(
            roster.filter(campaign_filter), requests
        )
    else:
        campaign_filter = in_campaign_range(campaign_range)
        roster_and_starts = resolve_roster_and_starts(
            inputs, roster.filter(campaign_filter), start_ids, max_level
        )
        downlines = Downlines(*roster_and_starts, max_level, paths=False)
        members = downlines.members()
        cyclic_starts = downlines.cyclic_starts()
    report_cyclic_starts(cyclic_starts, output_dir, strict)

    members = spool(members.select(*_DOWNLINE_KEY, "level", "account_key"))
    sales = warehouse.fetch_for(members) if warehouse else inputs.sales(campaign_filter)
    level_totals = (
        with_sales_total(members, sales)
        .groupBy(*_DOWNLINE_KEY, "level")
        .agg(F.count("*"), F.count("qv_dtc"), total("qv_dtc"))
        .toDF(*_DOWNLINE_KEY, *_METRIC_COLUMNS)
    )
    if start_ids is not None:
        return level_totals
    request_totals = skew_join(level_totals, requests, _DOWNLINE_KEY).filter(
        "level <= max_level"
    )
    return request_totals.select("request_id", *_METRIC_COLUMNS)


def _load_requests(inputs: Inputs) -> DataFrame:
    requests = inputs.table("report_requests").withColumnRenamed("start_id", "root_id")
    return requests.fillna({"max_level": ANY_LEVEL}).filter("max_level >= 1")


def _get_requested_downlines(
    roster: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return members and cyclic starts for each distinct downline, to its maximum requested depth."""
    max_depths = requests.groupBy(*_DOWNLINE_KEY).agg(F.max("max_level").alias("depth"))
    downlines = Downlines(
        roster, max_depths.withColumnRenamed("root_id", "id"), paths=False
    )
    members = lookup(downlines.members(), max_depths, _DOWNLINE_KEY).filter(
        "level <= depth"
    )
    cyclic_starts = lookup(downlines.cyclic_starts(), max_depths, _DOWNLINE_KEY).filter(
        "cycle_length < depth"
    )
    return members, cyclic_starts.drop("depth")
