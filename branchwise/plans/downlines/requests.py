"""Batch-process analysts' report requests, each with its own start account, campaign and depth.

If ``request_ids`` is set, a job processes only those requests and prunes the roster to the accounts
reachable from their start accounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.ancestors import JumpTables
from branchwise.operators.downlines import ANY_LEVEL, resolve_downline_requests
from branchwise.operators.fanout import skew_join
from branchwise.operators.frontier import prune_to_ancestors, prune_to_descendants
from branchwise.operators.joins import lookup, adaptive_semi_join
from branchwise.operators.roster import list_campaign_codes, current_rows
from branchwise.scratch import spool


def downline_depth_limit(
    spark: SparkSession, data_dir: str, *, request_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the downline for each request, limited to the request's ``max_level``."""
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster("sponsor_id", "qv")
    requests = _load_requests(inputs, request_ids)
    if request_ids is not None:
        roster = _prune_to_requested_downlines(roster, requests)
    return resolve_downline_requests(roster, requests).select(
        "request_id", "id", "level", "sponsor_id", "qv"
    )


def downline_period_diff(
    spark: SparkSession, data_dir: str, *, request_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return members that entered, left or moved within each requested downline between campaigns.

    The comparison campaign is offset from the request's campaign by ``campaign_diff`` periods. A
    member has moved if its level or sponsor differs. Identical requests are computed only once.
    """
    inputs = Inputs(spark, data_dir)
    requests = inputs.calendar.shift(
        _load_requests(inputs, request_ids), "other_campaign", F.col("campaign_diff")
    )
    comparison_key = F.struct(
        "start_id", "campaign", "other_campaign", "max_level"
    ).alias("question")
    keyed_requests = requests.filter("other_campaign <> campaign").select(
        "request_id", comparison_key
    )
    distinct_comparisons = (
        keyed_requests.select("question").distinct().select("question", "question.*")
    )
    campaign_requests = distinct_comparisons.withColumn(
        "campaign", F.explode(F.array("campaign", "other_campaign"))
    )
    roster = inputs.roster("sponsor_id")
    if request_ids is not None:
        roster = _prune_to_requested_downlines(roster, campaign_requests)
    is_other_campaign = F.col("campaign") == F.col("other_campaign")

    def pivot_by_campaign(column: str) -> list[Column]:
        base_value = F.when(~is_other_campaign, F.col(column))
        other_value = F.when(is_other_campaign, F.col(column))
        return [
            F.max(base_value).alias(column),
            F.max(other_value).alias(f"other_{column}"),
        ]

    same_sponsor = F.col("sponsor_id").eqNullSafe(F.col("other_sponsor_id"))
    change_type = (
        F.when(F.col("other_level").isNull(), "only_here")
        .when(F.col("level").isNull(), "only_other")
        .when((F.col("level") != F.col("other_level")) | ~same_sponsor, "moved")
    )
    group_keys = ["question", "id", "other_campaign"]
    member_diffs = (
        resolve_downline_requests(roster, campaign_requests)
        .groupBy(*group_keys)
        .agg(*pivot_by_campaign("level"), *pivot_by_campaign("sponsor_id"))
        .select(*group_keys, change_type.alias("difference"), "level", "other_level")
        .filter(F.col("difference").isNotNull())
    )
    return skew_join(member_diffs, keyed_requests, ["question"]).select(
        "request_id", *member_diffs.columns[1:]
    )


def upline_chain(
    spark: SparkSession, data_dir: str, *, request_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the sponsor chain for each request's start account, with its termination reason.

    The last member's ``ending`` is ``top`` (no sponsor), ``absent`` (sponsor missing from the
    roster) or ``cycle`` (sponsor already in the chain).
    """
    inputs = Inputs(spark, data_dir)
    requests = _load_requests(inputs, request_ids).select(
        "request_id", "campaign", "start_id"
    )
    starts = requests.withColumnRenamed("start_id", "id")
    campaign_filter = in_campaigns(list_campaign_codes(starts))
    roster = inputs.roster(
        "sponsor_id", "account_name", "badge_title", where=campaign_filter
    )
    if request_ids is not None:
        roster = spool(prune_to_ancestors(roster, starts))
    members = spool(JumpTables(roster, starts).uplines())
    enriched_members = lookup(
        members,
        current_rows(adaptive_semi_join(roster, members, ACCOUNT_KEY_COLUMNS)),
        ACCOUNT_KEY_COLUMNS,
        "inner",
    )
    return skew_join(enriched_members, requests, ["campaign", "start_id"]).select(
        "request_id", "distance", "id", "account_name", "badge_title", "ending"
    )


def _load_requests(inputs: Inputs, request_ids: Sequence[int] | None) -> DataFrame:
    requests = inputs.table("report_requests")
    return (
        requests
        if request_ids is None
        else requests.filter(F.col("request_id").isin(*request_ids))
    )


def _prune_to_requested_downlines(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune the roster to the requested downlines, using the maximum depth across all requests."""
    (max_depth,) = requests.agg(
        F.max(F.coalesce("max_level", F.lit(ANY_LEVEL)))
    ).first()
    return spool(
        prune_to_descendants(
            roster, requests.selectExpr("campaign", "start_id AS id"), max_depth
        )
    )
