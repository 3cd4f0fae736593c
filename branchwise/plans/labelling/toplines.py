"""Label the working roster with each account's topline and generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.errors import SponsorCycleError
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.changes import apply_changes
from branchwise.operators.generations import generation_counts
from branchwise.operators.roster import RosterSummary, resolve_campaigns_to_replace
from branchwise.operators.toplines import Toplines, assign_toplines
from branchwise.rules import CLOSING_CAMPAIGN, HOUSE_MAX_ID
from branchwise.scratch import new_scratch_path, materialize
from branchwise.session import run_concurrently
from branchwise.sources.schemas import ACCOUNT_FIELDS, LABEL_FIELDS, LINK_FIELDS
from branchwise.sources.tables import PartitionedTable, Partitions

LABELLED_SCHEMA = f"{ACCOUNT_FIELDS}, {LABEL_FIELDS}"
MEMBERS_SCHEMA = f"{LINK_FIELDS}, badge_title string, {LABEL_FIELDS}"


def topline_assign(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
    house_max_id: int = HOUSE_MAX_ID,
    strict: bool = False,
) -> DataFrame:
    """Label every account with its topline and generation, then write and return the result.

    Only the selected campaigns are overwritten. Labels are written to ``labelled_accounts``,
    rejected rows to ``set_aside_accounts``, and roots on a cycle to ``cyclic_roots``.
    In ``strict`` mode, a cyclic root raises an error and the stored labels are left unchanged.
    """
    output_dir = output_dir or new_scratch_path(spark, "toplines")
    roster = Inputs(spark, data_dir).table("accounts").filter(in_campaigns(campaigns))
    summary = RosterSummary(roster)
    target_campaigns = (
        summary.campaigns
        if campaigns is None
        else resolve_campaigns_to_replace(roster, campaigns)
    )
    labels_table = PartitionedTable(
        spark, f"{output_dir}/labelled_accounts", LABELLED_SCHEMA
    )
    cyclic_roots_table = PartitionedTable(
        spark, f"{output_dir}/cyclic_roots", f"{LINK_FIELDS}, cycle_length int"
    )

    def store_labels() -> None:
        toplines = Toplines(roster, house_max_id, sponsors=summary.sponsors)
        if strict and (root := toplines.cyclic_roots().first()):
            raise SponsorCycleError(
                f"root {root.id} lies on a cycle in {root.campaign}"
            )
        run_concurrently(
            spark,
            lambda: labels_table.replace(toplines.labelled(), target_campaigns),
            lambda: cyclic_roots_table.replace(
                toplines.cyclic_roots(), target_campaigns
            ),
        )

    rejected_path = f"{output_dir}/set_aside_accounts"
    run_concurrently(
        spark,
        store_labels,
        lambda: store_rejected_rows(summary, rejected_path, target_campaigns),
    )
    return labels_table.read(target_campaigns)


def store_rejected_rows(
    summary: RosterSummary, path: str, campaigns: Partitions
) -> None:
    """Write null-key and superseded rows with their rejection reason, overwriting ``campaigns``."""
    rejected = summary.set_aside_rows()
    PartitionedTable(rejected.sparkSession, path, rejected.schema).replace(
        rejected, campaigns
    )


def topline_members(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
    house_max_id: int = HOUSE_MAX_ID,
) -> DataFrame:
    """Rebuild the member table of the non-house branches, overwriting all existing rows.

    An account with several branch heads among its ancestors is listed under each of them.
    """
    output_dir = output_dir or new_scratch_path(spark, "topline-members")
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster("sponsor_id", "badge_title", where=in_campaigns(campaigns))
    members_table = PartitionedTable(
        spark, f"{output_dir}/topline_members", MEMBERS_SCHEMA
    )
    members_table.replace(Toplines(roster, house_max_id).members())
    return members_table.read()


def generation_count(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: int | None = None,
    generation: int | None = None,
) -> DataFrame:
    """Count the accounts per campaign and branch generation, up to the first empty generation.

    If both ``campaign`` and ``generation`` are given, return only the count for that pair, which
    is 0 if either does not exist.
    """
    requested_pair = None
    if generation is not None:
        if campaign is None:
            raise ValueError("a single generation is counted in a single campaign")
        requested_pair = spark.range(1).select(
            F.lit(campaign).cast("bigint").alias("campaign"),
            F.lit(generation).alias("generation"),
        )
    roster = Inputs(spark, data_dir).roster("sponsor_id", where=in_campaigns(campaign))
    return generation_counts(assign_toplines(roster), requested_pair)


def campaign_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign: int = CLOSING_CAMPAIGN,
) -> DataFrame:
    """Apply one campaign's changes, relabel it, and overwrite its partition in the labels table.

    The first run on an output directory writes labels for all campaigns. Later runs neither
    relabel nor rewrite the other campaigns. Returns the full table.
    """
    output_dir = output_dir or new_scratch_path(spark, "relabelled")
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaigns(campaign)
    changes = inputs.table("account_changes").filter(campaign_filter)
    corrected = apply_changes(
        inputs.accounts("sponsor_id", where=campaign_filter), changes
    )

    labels_table = PartitionedTable(
        spark, f"{output_dir}/labels", f"{LINK_FIELDS}, {LABEL_FIELDS}"
    )
    _, relabelled = run_concurrently(
        spark,
        lambda: labels_table.create_once(
            lambda: assign_toplines(inputs.roster("sponsor_id"))
        ),
        lambda: assign_toplines(materialize(corrected), validate=False),
    )
    labels_table.rewrite(lambda _: relabelled, [campaign])
    return labels_table.read()
