"""Downline listings for selected start accounts, defaulting to all those in ``report_requests``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import has_status
from branchwise.functions.campaigns import Campaigns, in_campaigns, in_campaign_range
from branchwise.functions.text import indent_name, format_path
from branchwise.inputs import Inputs
from branchwise.operators.downlines import Downlines, with_preorder_position
from branchwise.operators.joins import lookup, semi_join
from branchwise.operators.ordered import with_rank
from branchwise.operators.roster import current_rows, project_roster
from branchwise.plans.downlines.starts import (
    report_cyclic_starts,
    resolve_roster_and_starts,
)
from branchwise.rules import QUALIFYING_STATUSES, REPORT_LEVELS, REPORT_RANGE
from branchwise.session import run_concurrently

_MEMBER_KEY = ["campaign", "root_id", "id"]


def downline_expand(
    spark: SparkSession,
    data_dir: str,
    *,
    start_ids: Sequence[int] | None = None,
    campaigns: Campaigns = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each start account's full downline with level, path, sponsor name and root name.

    Start accounts in a sponsor cycle are written to ``cyclic_starts`` and fail a ``strict`` run.
    """
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster(
        "sponsor_id", "account_name", "qv", where=in_campaigns(campaigns)
    )
    roster, starts = resolve_roster_and_starts(
        inputs, roster, start_ids, max_level=None
    )
    name_columns = ["account_name"]
    downlines = Downlines(
        roster, starts, parent_columns=name_columns, root_columns=name_columns
    )
    report_cyclic_starts(downlines.cyclic_starts(), output_dir, strict)
    return downlines.members().select(
        *_MEMBER_KEY,
        "level",
        "path",
        "sponsor_id",
        F.col("parent_account_name").alias("parent_name"),
        F.col("root_account_name").alias("root_name"),
        "qv",
    )


def downline_status_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    start_ids: Sequence[int] | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
    max_level: int = REPORT_LEVELS,
    statuses: Sequence[str] = QUALIFYING_STATUSES,
) -> DataFrame:
    """Filter downline members by status without pruning the descendants of excluded members."""
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster(
        "sponsor_id", "status", where=in_campaign_range(campaign_range)
    )
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    downlines = Downlines(roster, starts, max_level)
    members = downlines.members(downlines.accounts.filter(has_status(statuses)))
    lineage_ids = format_path(F.col("path")).alias("lineage_ids")
    return members.select(*_MEMBER_KEY, "level", "sponsor_id", "status", lineage_ids)


def downline_sibling_order(
    spark: SparkSession,
    data_dir: str,
    *,
    start_ids: Sequence[int] | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
    max_level: int = REPORT_LEVELS,
) -> DataFrame:
    """Number members in depth-first preorder, with siblings ordered by id and names indented.

    Sort a campaign by ``start_rank`` and ``position`` to list its downlines consecutively.
    """
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster(
        "sponsor_id", "account_name", where=in_campaign_range(campaign_range)
    )
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    start_accounts = current_rows(
        semi_join(project_roster(roster, "sponsor_id"), starts, ["id"])
    )
    start_order = [F.asc_nulls_last("sponsor_id"), "id"]
    preorder_members, ranked_starts = run_concurrently(
        spark,
        lambda: with_preorder_position(Downlines(roster, starts, max_level).members()),
        lambda: with_rank(start_accounts, ["campaign"], start_order, "start_rank"),
    )
    start_ranks = ranked_starts.select(
        "campaign", F.col("id").alias("root_id"), "start_rank"
    )
    return lookup(preorder_members, start_ranks, ["campaign", "root_id"]).select(
        *_MEMBER_KEY,
        "start_rank",
        "position",
        "level",
        indent_name("account_name", "level").alias("nom"),
    )


def downline_parent_attr(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("badge_title", "status", "qv"),
    start_ids: Sequence[int] | None = None,
    campaigns: Campaigns = None,
    max_level: int | None = None,
) -> DataFrame:
    """Return ``columns`` for each member and its sponsor; sponsor values are null for the root."""
    inputs = Inputs(spark, data_dir)
    roster = inputs.table("accounts").filter(in_campaigns(campaigns))
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    members = Downlines(
        roster, starts, max_level, parent_columns=columns, paths=False
    ).members()
    return members.select(
        *_MEMBER_KEY, "level", *columns, *(f"parent_{name}" for name in columns)
    )


def downline_root_attr(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("account_key", "badge_title", "status"),
    start_ids: Sequence[int] | None = None,
    campaigns: Campaigns = None,
    max_level: int | None = None,
) -> DataFrame:
    """Propagate each start account's ``columns`` to its members so they can be grouped by leader."""
    inputs = Inputs(spark, data_dir)
    roster = inputs.table("accounts").filter(in_campaigns(campaigns))
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    members = Downlines(
        roster, starts, max_level, root_columns=columns, paths=False
    ).members()
    return members.select(*_MEMBER_KEY, "level", *(f"root_{name}" for name in columns))


def downline_path(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "id",
    separator: str = "/",
    start_ids: Sequence[int] | None = None,
    campaigns: Campaigns = None,
    max_level: int | None = None,
) -> DataFrame:
    """Format each root-to-member path as a delimited string, for tools without array support.

    The output column is ``lineage_ids`` for id paths and ``lineage_<column>`` for any other
    ``column``, such as account names. Null values become empty path segments.
    """
    inputs = Inputs(spark, data_dir)
    roster = inputs.table("accounts").filter(in_campaigns(campaigns))
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    members = Downlines(roster, starts, max_level, path_column=column).members()
    output_column = "lineage_ids" if column == "id" else f"lineage_{column}"
    return members.select(
        *_MEMBER_KEY,
        "level",
        format_path(F.col("path"), separator).alias(output_column),
    )


def downline_indent(
    spark: SparkSession,
    data_dir: str,
    *,
    indent: str = "  ",
    start_ids: Sequence[int] | None = None,
    campaigns: Campaigns = None,
    max_level: int | None = None,
) -> DataFrame:
    """Return each member's name indented by level, including members without sales."""
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster("sponsor_id", "account_name", where=in_campaigns(campaigns))
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    members = Downlines(roster, starts, max_level, paths=False).members()
    return members.select(
        *_MEMBER_KEY, "level", indent_name("account_name", "level", indent).alias("nom")
    )
