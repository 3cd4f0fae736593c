"""A closure table and an interval index for querying downlines without traversing the tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.chains import with_chain
from branchwise.operators.intervals import build_interval_index
from branchwise.operators.roster import resolve_campaigns_to_replace
from branchwise.scratch import new_scratch_path
from branchwise.sources.tables import PartitionedTable

CLOSURE_SCHEMA = "campaign bigint, ancestor_id bigint, id bigint, distance int"


def ancestor_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
) -> DataFrame:
    """Write and return all account-ancestor pairs, including each account itself at distance 0."""
    output_dir = output_dir or new_scratch_path(spark, "closure")
    roster = Inputs(spark, data_dir).roster("sponsor_id", where=in_campaigns(campaigns))
    ancestors = F.posexplode("chain").alias("distance", "ancestor_id")
    table = PartitionedTable(spark, f"{output_dir}/ancestor_closure", CLOSURE_SCHEMA)
    target_campaigns = resolve_campaigns_to_replace(roster, campaigns)
    table.replace(
        with_chain(roster).select(*ACCOUNT_KEY_COLUMNS, ancestors), target_campaigns
    )
    return table.read(target_campaigns)


def tree_interval_index(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Number each campaign's forest in preorder, so that every downline is a contiguous range."""
    roster = Inputs(spark, data_dir).roster("sponsor_id", where=in_campaigns(campaigns))
    return build_interval_index(roster)
