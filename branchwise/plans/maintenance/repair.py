"""Repair the links that prevent topline assignment: first missing sponsors, then cycles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, is_root
from branchwise.inputs import Inputs
from branchwise.operators.climb import climb, get_sponsors
from branchwise.operators.joins import join_on_sponsor, semi_join
from branchwise.operators.roster import list_campaign_codes
from branchwise.rules import HOUSE_MAX_ID
from branchwise.scratch import new_scratch_path, spool
from branchwise.sources.schemas import ACCOUNT_FIELDS, ACCOUNT_VALUE_COLUMNS
from branchwise.sources.tables import PartitionedTable

REPAIRED_SCHEMA = f"{ACCOUNT_FIELDS}, former_sponsor_id bigint, action string"


def roster_repair(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the roster without missing sponsors or cycles, and return its links.

    Accounts whose sponsor has no row in their campaign are reassigned to that sponsor's last known
    upline (``reattached``), or get a null sponsor if it is unknown or cyclic (``detached``).
    Each cycle is then broken by clearing the sponsor of its smallest id (``cycle_cut``). All other
    accounts are ``kept``. House accounts are never treated as missing. A rerun overwrites
    ``repaired_roster``.
    """
    output_dir = output_dir or new_scratch_path(spark, "repair")
    accounts = spool(Inputs(spark, data_dir).accounts(*ACCOUNT_VALUE_COLUMNS))
    is_unchanged = F.col("action").isNull()
    reassigned = join_on_sponsor(
        accounts, spool(_find_replacement_sponsors(accounts))
    ).withColumns(
        {
            "former_sponsor_id": F.col("sponsor_id"),
            "sponsor_id": F.when(is_unchanged, F.col("sponsor_id")).otherwise(
                F.col("stand_in_id")
            ),
            "action": F.coalesce("action", F.lit("kept")),
        }
    )
    cycle_breaks = (
        climb(get_sponsors(reassigned), {})
        .filter("id = cycle_id")
        .select(*ACCOUNT_KEY_COLUMNS, "cycle_id")
    )
    is_cycle_break = F.col("cycle_id").isNotNull()
    repaired = reassigned.join(cycle_breaks, ACCOUNT_KEY_COLUMNS, "left").withColumns(
        {
            "sponsor_id": F.when(~is_cycle_break, F.col("sponsor_id")),
            "action": F.when(is_cycle_break, "cycle_cut").otherwise(F.col("action")),
        }
    )
    table = PartitionedTable(spark, f"{output_dir}/repaired_roster", REPAIRED_SCHEMA)
    table.replace(repaired.select(*table.schema.names))
    return table.read().select(
        *ACCOUNT_KEY_COLUMNS, "sponsor_id", "former_sponsor_id", "action"
    )


def _find_replacement_sponsors(accounts: DataFrame) -> DataFrame:
    """Return the replacement (``stand_in_id``) and repair ``action`` for each missing sponsor."""
    links = accounts.select(*ACCOUNT_KEY_COLUMNS, "sponsor_id")
    referenced_sponsors = links.select(
        "campaign", F.col("sponsor_id").alias("id")
    ).filter(F.col("id") > HOUSE_MAX_ID)
    link_history = spool(semi_join(links, referenced_sponsors, ["id"]))
    existing_sponsors = link_history.select(
        *ACCOUNT_KEY_COLUMNS, F.lit(True).alias("is_present")
    )
    upline_ends = climb(
        spool(_forward_fill_links(link_history, list_campaign_codes(links))), {}
    ).filter("NOT cyclic")
    replacements = (
        join_on_sponsor(
            upline_ends.select(
                *ACCOUNT_KEY_COLUMNS, F.col("next_id").alias("sponsor_id")
            ),
            existing_sponsors,
        )
        .filter(is_root() | F.col("is_present"))
        .select(
            *ACCOUNT_KEY_COLUMNS,
            F.col("sponsor_id").alias("stand_in_id"),
            F.lit("reattached").alias("action"),
        )
    )
    missing_sponsors = referenced_sponsors.distinct().join(
        existing_sponsors, ACCOUNT_KEY_COLUMNS, "left_anti"
    )
    return missing_sponsors.join(replacements, ACCOUNT_KEY_COLUMNS, "left").fillna(
        {"action": "detached"}
    )


def _forward_fill_links(
    link_history: DataFrame, campaign_codes: list[int]
) -> DataFrame:
    """Return each account's last known link for every later campaign in which it has no row."""
    next_seen_campaign = F.lead("campaign").over(
        Window.partitionBy("id").orderBy("campaign")
    )
    gap_campaigns = F.filter(
        F.lit(campaign_codes).cast("array<bigint>"),
        lambda code: (code > F.col("campaign"))
        & (F.isnull("back_in") | (code < F.col("back_in"))),
    )
    link_intervals = link_history.withColumn("back_in", next_seen_campaign)
    return link_intervals.select(
        F.explode(gap_campaigns).alias("campaign"), "id", "sponsor_id"
    )
