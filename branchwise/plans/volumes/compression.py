"""Hierarchy compression jobs that skip unqualified or untitled sponsors."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_status
from branchwise.functions.amounts import cast_to_total_type, zero_if_null, total
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.climb import climb, get_sponsors, sum_fold
from branchwise.operators.forest import with_chain_count
from branchwise.operators.joins import join_on_sponsor
from branchwise.operators.marks import (
    ancestor_marks,
    marks_fold,
    with_flagged_ancestors,
)
from branchwise.operators.roster import resolve_campaigns_to_replace, current_rows
from branchwise.operators.units import compute_breakaway_units
from branchwise.rules import HOUSE_MAX_ID, LEADER_QV, QUALIFYING_STATUSES
from branchwise.scratch import new_scratch_path
from branchwise.sources.tables import PartitionedTable

# The share of an account's volume paid to its nearest, second and third qualified sponsor.
OVERRIDE_RATES = (Decimal("0.05"), Decimal("0.03"), Decimal("0.01"))


def sponsor_compression(
    spark: SparkSession,
    data_dir: str,
    *,
    campaigns: Campaigns = None,
    statuses: Sequence[str] = QUALIFYING_STATUSES,
) -> DataFrame:
    """Link each account to its nearest ancestor whose status is in ``statuses``."""
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster(
        "sponsor_id",
        has_status(statuses).alias("qualifies"),
        where=in_campaigns(campaigns),
    )
    is_qualified = F.col("qualifies")
    qualified_flag = is_qualified.cast("int")
    folds = {
        "above": marks_fold(is_qualified, limit=1),
        "qualified": sum_fold(qualified_flag),
    }
    sponsors = with_chain_count(
        climb(get_sponsors(roster, "qualifies"), folds), "qualified", qualified_flag
    )
    nearest_ancestor = F.get(ancestor_marks("above"), 0)
    # An account in a cycle is the last member of its sponsor's chain and must not count itself.
    self_count = F.when(
        F.col("cycle_recruit_id") == F.col("id"), qualified_flag
    ).otherwise(0)
    sponsor_chains = sponsors.select(*ACCOUNT_KEY_COLUMNS, *folds, "cycle_recruit_id")
    return join_on_sponsor(current_rows(roster), sponsor_chains).select(
        *ACCOUNT_KEY_COLUMNS,
        "sponsor_id",
        nearest_ancestor.id.alias("compressed_sponsor_id"),
        nearest_ancestor.distance.alias("distance"),
        (zero_if_null("qualified") - self_count).cast("int").alias("qualified_above"),
    )


def leader_unit_volume(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Aggregate size and volume over each titled leader's downline, excluding nested units."""
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaigns(campaigns)
    has_title = F.col("badge_title").isNotNull()
    roster = inputs.roster(
        "sponsor_id", "qv", has_title.alias("leads"), where=campaign_filter
    )
    upline_leader_id = F.get("above", 0).id
    unit_leader_id = F.when(F.col("leads"), F.col("id")).otherwise(upline_leader_id)
    units = (
        with_flagged_ancestors(roster, "leads", limit=1)
        .groupBy("campaign", unit_leader_id.alias("id"))
        .agg(
            F.max(F.when(F.col("leads"), upline_leader_id)).alias("parent_leader_id"),
            F.count("*").alias("unit_size"),
            total("qv").alias("unit_qv"),
        )
    )
    return (
        inputs.accounts("badge_title", where=campaign_filter)
        .filter(has_title)
        .join(units, ACCOUNT_KEY_COLUMNS)
    )


def leader_qualification(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = LEADER_QV,
    campaigns: Campaigns = None,
) -> DataFrame:
    """Determine bottom-up which accounts qualify as leaders by volume.

    An account qualifies if its unit's volume reaches ``threshold``; that unit then no longer rolls
    up to its sponsors. ``leader_legs`` counts the direct recruits that are qualified leaders or
    have one in their downline.
    """
    roster = Inputs(spark, data_dir).roster(
        "sponsor_id", "qv", where=in_campaigns(campaigns)
    )
    return compute_breakaway_units(roster, threshold)


def override_payout(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
    rates: Sequence[Decimal] = OVERRIDE_RATES,
) -> DataFrame:
    """Write and return each sponsor's override commission on downline volume.

    ``rates`` apply in order to each account's nearest qualified, non-house ancestors.
    Each payout is summed exactly and rounded once. A rerun overwrites the selected campaigns.
    """
    output_dir = output_dir or new_scratch_path(spark, "payouts")
    is_qualified = has_status() & (F.col("id") > HOUSE_MAX_ID)
    roster = Inputs(spark, data_dir).roster(
        "sponsor_id",
        "qv",
        is_qualified.alias("qualifies"),
        where=in_campaigns(campaigns),
    )
    payout_rate = F.array(*(F.lit(Decimal(str(rate))) for rate in rates))[
        F.col("place")
    ]
    payouts = (
        with_flagged_ancestors(roster, "qualifies", limit=len(rates))
        .filter(F.col("qv") != 0)
        .select("campaign", "qv", F.posexplode("above.id").alias("place", "id"))
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("contributors"),
            total("qv").alias("base_qv"),
            cast_to_total_type(F.round(F.sum(F.col("qv") * payout_rate), 2)).alias(
                "payout"
            ),
        )
    )
    table = PartitionedTable(spark, f"{output_dir}/payouts", payouts.schema)
    target_campaigns = resolve_campaigns_to_replace(roster, campaigns)
    table.replace(payouts, target_campaigns)
    return table.read(target_campaigns)
