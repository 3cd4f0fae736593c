"""Detect dangling and cyclic sponsor links, and changes that would introduce them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key, is_root
from branchwise.functions.amounts import zero_if_null
from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.changes import REMOVAL
from branchwise.operators.climb import climb, get_sponsors, sum_fold
from branchwise.operators.forest import (
    CYCLE_KEY,
    break_cycles,
    gather,
    with_chain_count,
)
from branchwise.operators.joins import join_on_sponsor, lookup, semi_join
from branchwise.operators.marks import marks_fold
from branchwise.operators.roster import list_campaign_codes, current_rows
from branchwise.scratch import new_scratch_path, materialize, spool
from branchwise.session import run_concurrently
from branchwise.sources.tables import Table

_VALID_VERDICTS = ("ok", "same_sponsor")


def sponsor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account on a sponsor cycle, with its number of descendants outside the cycle.

    A cycle is identified by its smallest id. Each descendant counts toward the member at which its
    chain enters the cycle.
    """
    roster = Inputs(spark, data_dir).roster("sponsor_id")
    recruit_counts = (
        current_rows(roster)
        .groupBy("campaign", F.col("sponsor_id").alias("id"))
        .count()
    )
    cyclic_sponsors = spool(
        climb(get_sponsors(roster), {})
        .filter("cyclic")
        .join(recruit_counts, ACCOUNT_KEY_COLUMNS)
    )
    members = gather(break_cycles(cyclic_sponsors), {"count": F.sum}).filter(
        F.col("lap").isNotNull()
    )
    cycle_lengths = members.groupBy(*CYCLE_KEY).agg(
        F.count("*").cast("int").alias("cycle_length")
    )
    # The count includes the member's recruit on the cycle and, unless the cycle was broken at that
    # link, all of that recruit's descendants.
    cycle_recruit_totals = members.filter(F.col("id") != F.col("cycle_id")).select(
        "campaign", F.col("sponsor_id").alias("id"), F.col("count").alias("further")
    )
    accounts_below = (F.col("count") - zero_if_null("further") - 1).alias(
        "accounts_below"
    )
    member_stats = lookup(
        members.join(cycle_recruit_totals, ACCOUNT_KEY_COLUMNS, "left"),
        cycle_lengths,
        CYCLE_KEY,
    )
    return member_stats.select(
        *ACCOUNT_KEY_COLUMNS, "sponsor_id", "cycle_id", "cycle_length", accounts_below
    )


def orphan_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account without a topline, with the cause: a missing sponsor or a cycle above it.

    ``break_id`` is the missing sponsor's id, or the cycle's smallest id. ``branch_size`` is the
    number of accounts that fixing that link would reconnect.
    """
    roster = Inputs(spark, data_dir).roster("sponsor_id")
    # With roots' sponsor links removed, only a chain without a root ends in a break or a cycle.
    links = roster.withColumn("sponsor_id", F.when(~is_root(), F.col("sponsor_id")))
    sponsors = climb(get_sponsors(links), {"length": sum_fold(F.lit(1))})
    chains = with_chain_count(sponsors, "length", F.lit(1)).drop("sponsor_id")
    chain_break_id = F.coalesce("cycle_id", "next_id")
    break_id = F.when(F.col("length").isNull(), F.col("sponsor_id")).otherwise(
        chain_break_id
    )
    # An account on a cycle is already counted in its sponsor's chain.
    self_count = F.when(F.col("cycle_recruit_id") == F.col("id"), 0).otherwise(1)
    orphans = materialize(
        join_on_sponsor(current_rows(links), chains)
        .filter(break_id.isNotNull())
        .select(
            *ACCOUNT_KEY_COLUMNS,
            F.when(F.col("cyclic"), "cycle")
            .otherwise("missing_sponsor")
            .alias("cause"),
            break_id.alias("break_id"),
            (zero_if_null("length") + self_count).cast("int").alias("chain_length"),
        )
    )
    break_key = ["campaign", "break_id"]
    branch_sizes = orphans.groupBy(*break_key).agg(F.count("*").alias("branch_size"))
    return lookup(orphans, branch_sizes, break_key).select(
        *orphans.columns, "branch_size"
    )


def sponsor_change_check(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each sign-up and correction independently against the current tree.

    Changes with the verdict ``no_key``, ``self``, ``cycle`` or ``unknown_sponsor`` are written to
    ``rejected_changes``; the others are ``same_sponsor`` or ``ok``.
    """
    output_dir = output_dir or new_scratch_path(spark, "change-check")
    inputs = Inputs(spark, data_dir)
    changes = inputs.table("account_changes").filter(F.col("op") != REMOVAL).distinct()
    links = inputs.roster(
        "sponsor_id", where=in_campaigns(list_campaign_codes(changes))
    )
    referenced_keys = changes.select(
        "campaign", F.explode(F.array("id", "sponsor_id")).alias("id")
    )
    accounts, changed_upline_ids = run_concurrently(
        spark,
        lambda: spool(
            current_rows(semi_join(links, referenced_keys, ACCOUNT_KEY_COLUMNS))
        ),
        lambda: _find_changed_upline_ids(get_sponsors(links), changes),
    )

    upline = F.concat(F.array("id", "sponsor_id"), F.coalesce("changed", F.array()))
    uplines = join_on_sponsor(accounts, changed_upline_ids).select(
        *ACCOUNT_KEY_COLUMNS, upline.alias("upline")
    )
    current_links = accounts.select(
        *ACCOUNT_KEY_COLUMNS, F.struct("sponsor_id").alias("current")
    )
    sponsor_id = F.col("sponsor_id")
    is_unchanged = F.col("current").isNotNull() & F.col(
        "current.sponsor_id"
    ).eqNullSafe(sponsor_id)
    verdict = (
        F.when(~has_key(), "no_key")
        .when(is_unchanged, "same_sponsor")
        .when(sponsor_id == F.col("id"), "self")
        .when(F.array_contains("upline", F.col("id")), "cycle")
        .when(~is_root() & F.col("upline").isNull(), "unknown_sponsor")
        .otherwise("ok")
    )
    validated = materialize(
        join_on_sponsor(
            lookup(changes, current_links, ACCOUNT_KEY_COLUMNS), uplines
        ).select(*changes.columns, verdict.alias("verdict"))
    )
    rejected = validated.filter(~F.col("verdict").isin(*_VALID_VERDICTS))
    Table(spark, f"{output_dir}/rejected_changes", validated.schema).replace(rejected)
    return validated.select("change_id", *ACCOUNT_KEY_COLUMNS, "sponsor_id", "verdict")


def _find_changed_upline_ids(sponsors: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changed ids on each sponsor's chain, as only those can create a cycle.

    The missing id at which a chain ends is included too, as it may sign up below its own orphans.
    """
    changed_keys = (
        changes.select(*ACCOUNT_KEY_COLUMNS)
        .distinct()
        .withColumn("is_changed", F.lit(True))
    )
    chains = climb(
        materialize(lookup(sponsors, changed_keys, ACCOUNT_KEY_COLUMNS)),
        {"marks": marks_fold(F.col("is_changed"))},
    )
    return chains.select(
        *ACCOUNT_KEY_COLUMNS,
        F.array_append("marks.id", F.col("next_id")).alias("changed"),
    )
