"""Reports on branch growth, account transfers, churn and the impact of pending changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import safe_ratio, total
from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.activity import get_order_activity, compute_standings
from branchwise.operators.ancestors import JumpTables
from branchwise.operators.calendar import match_campaigns
from branchwise.operators.changes import apply_changes
from branchwise.operators.frontier import prune_to_ancestors
from branchwise.operators.joins import lookup
from branchwise.operators.ordered import with_rank
from branchwise.operators.roster import list_campaign_codes
from branchwise.operators.toplines import BRANCH_KEY, assign_toplines
from branchwise.rules import CAMPAIGNS_PER_YEAR
from branchwise.scratch import spool
from branchwise.session import run_concurrently


def topline_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by volume and compare each with its previous-campaign and year-ago volume."""
    inputs = Inputs(spark, data_dir)
    volumes = (
        assign_toplines(inputs.roster("sponsor_id", "qv"))
        .filter(F.col("topline_id").isNotNull())
        .groupBy(*BRANCH_KEY)
        .agg(total("qv").alias("qv"))
    )
    ranked = with_rank(volumes, ["campaign"], [F.desc("qv")], "qv_rank")
    history_window = Window.partitionBy("topline_id").orderBy("campaign_id")
    known_campaign_qv = F.when(F.col("campaign_id").isNotNull(), F.col("qv"))
    lag_columns = {
        name: F.max(known_campaign_qv).over(
            history_window.rangeBetween(-periods, -periods)
        )
        for name, periods in (("previous_qv", 1), ("year_ago_qv", CAMPAIGNS_PER_YEAR))
    }
    return (
        inputs.calendar.with_ordinal(ranked)
        .withColumns(lag_columns)
        .withColumn(
            "growth",
            safe_ratio(F.col("qv") - F.col("previous_qv"), F.col("previous_qv")),
        )
        .drop("campaign_id")
    )


def topline_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accounts and volume that move between branches in consecutive campaigns.

    ``own_moves`` counts accounts whose own sponsor changed; the rest moved due to an upline change.
    """
    inputs = Inputs(spark, data_dir)
    labelled = spool(
        assign_toplines(inputs.roster("sponsor_id", "qv")).drop("generation")
    )
    sponsor_changed = ~F.col("sponsor_id").eqNullSafe(F.col("other_sponsor_id"))
    return (
        match_campaigns(labelled, inputs.calendar, -1, ["sponsor_id", "topline_id"])
        .filter(
            F.col("matched")
            & ~F.col("topline_id").eqNullSafe(F.col("other_topline_id"))
        )
        .groupBy(
            "campaign",
            F.col("other_topline_id").alias("from_topline_id"),
            F.col("topline_id").alias("to_topline_id"),
        )
        .agg(
            F.count("*").alias("account_count"),
            F.count_if(sponsor_changed).alias("own_moves"),
            total("qv").alias("qv"),
        )
    )


def topline_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and newly inactive accounts per branch, based on order activity."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.calendar.known(
        assign_toplines(inputs.roster("sponsor_id", "account_key"))
    )
    standings = compute_standings(
        get_order_activity(inputs.table("account_orders"), inputs.calendar)
    )
    standing = F.col("standing")
    return (
        lookup(accounts, standings, ["account_key", "campaign_id"])
        .groupBy(*BRANCH_KEY)
        .agg(
            F.count("*").alias("account_count"),
            F.count_if(standing != "inactive").alias("active_accounts"),
            F.count_if(standing == "new").alias("newcomers"),
            F.count_if(standing == "inactive").alias("inactives"),
        )
    )


def topline_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that applying all pending changes would add, remove or relabel.

    Includes all descendants of moved or removed accounts. Campaigns without changes are not read.
    """
    inputs = Inputs(spark, data_dir)
    changes = inputs.table("account_changes")
    accounts = spool(
        inputs.accounts("sponsor_id", where=in_campaigns(list_campaign_codes(changes)))
    )
    labels = F.struct("topline_id", "generation")
    updated_accounts = apply_changes(accounts, changes)
    before, after = run_concurrently(
        spark,
        lambda: assign_toplines(accounts, validate=False).select(
            *ACCOUNT_KEY_COLUMNS, labels.alias("old")
        ),
        lambda: assign_toplines(updated_accounts, validate=False).select(
            *ACCOUNT_KEY_COLUMNS, labels.alias("new")
        ),
    )
    effect = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "relabelled")
    )
    label_columns = (
        F.col(side)[label].alias(f"{side}_{label}")
        for side in ("old", "new")
        for label in ("topline_id", "generation")
    )
    return (
        before.join(after, ACCOUNT_KEY_COLUMNS, "full")
        .select(*ACCOUNT_KEY_COLUMNS, effect.alias("effect"), *label_columns)
        .filter(F.col("effect").isNotNull())
    )


def sponsor_move_common_upline(
    spark: SparkSession, data_dir: str, *, account_ids: Sequence[int] | None = None
) -> DataFrame:
    """Find the lowest common ancestor of the old and new sponsors for each sponsor change.

    Both uplines come from the previous campaign. Short distances indicate a move within a leg; no
    common ancestor indicates a move to a disconnected branch. If ``account_ids`` is set, only those
    accounts' moves and their sponsors' ancestors are processed.
    """
    inputs = Inputs(spark, data_dir)
    account_filter = None if account_ids is None else F.col("id").isin(*account_ids)
    accounts = spool(inputs.accounts("sponsor_id", where=account_filter))
    moves = spool(
        match_campaigns(accounts, inputs.calendar, -1, ["sponsor_id"])
        .filter("sponsor_id <> other_sponsor_id")
        .withColumnsRenamed(
            {"other_sponsor_id": "old_sponsor_id", "sponsor_id": "new_sponsor_id"}
        )
    )
    join_keys = ["other_campaign", "old_sponsor_id", "new_sponsor_id"]
    sponsor_pairs = moves.select(*join_keys).toDF("campaign", "one_id", "other_id")
    sponsors = sponsor_pairs.select(
        "campaign", F.explode(F.array("one_id", "other_id")).alias("id")
    )
    if account_ids is not None:
        accounts = spool(prune_to_ancestors(inputs.roster("sponsor_id"), sponsors))
    common_ancestors = JumpTables(accounts, sponsors).common_uplines(sponsor_pairs)
    enriched_moves = lookup(
        moves,
        common_ancestors.toDF(*join_keys, "old_distance", "new_distance", "common_id"),
        join_keys,
    )
    return enriched_moves.select(
        *ACCOUNT_KEY_COLUMNS,
        *join_keys[1:],
        "common_id",
        "old_distance",
        "new_distance",
    )
