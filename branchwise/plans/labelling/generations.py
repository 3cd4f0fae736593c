"""Label the official register with each account's generation below the company accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.generations import assign_generations
from branchwise.operators.roster import RosterSummary, resolve_campaigns_to_replace
from branchwise.plans.labelling.toplines import store_rejected_rows
from branchwise.scratch import new_scratch_path
from branchwise.session import run_concurrently
from branchwise.sources.schemas import LINK_FIELDS
from branchwise.sources.tables import PartitionedTable

GENERATIONS_SCHEMA = f"{LINK_FIELDS}, generation int"
GENERATION_MEMBERS_SCHEMA = "campaign bigint, id bigint, generation int"


def generation_assign(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
) -> DataFrame:
    """Assign a generation to every official account, then write and return the result.

    Only the selected campaigns are overwritten, and only after all their labels are computed.
    Rejected rows are written to ``set_aside_official``.
    """
    output_dir = output_dir or new_scratch_path(spark, "generations")
    register = Inputs(spark, data_dir).register(where=in_campaigns(campaigns))
    summary = RosterSummary(register)
    target_campaigns = (
        summary.campaigns
        if campaigns is None
        else resolve_campaigns_to_replace(register, campaigns)
    )
    labels_table = PartitionedTable(
        spark, f"{output_dir}/official_generations", GENERATIONS_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: labels_table.replace(
            assign_generations(register, sponsors=summary.sponsors), target_campaigns
        ),
        lambda: store_rejected_rows(
            summary, f"{output_dir}/set_aside_official", target_campaigns
        ),
    )
    return labels_table.read(target_campaigns)


def generation_members(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
) -> DataFrame:
    """Rebuild the table of accounts with an official generation, overwriting all existing rows."""
    output_dir = output_dir or new_scratch_path(spark, "generation-members")
    register = Inputs(spark, data_dir).register(where=in_campaigns(campaigns))
    members_table = PartitionedTable(
        spark, f"{output_dir}/generation_members", GENERATION_MEMBERS_SCHEMA
    )
    members_table.replace(get_accounts_with_generation(assign_generations(register)))
    return members_table.read()


def get_accounts_with_generation(labelled: DataFrame) -> DataFrame:
    """Return the key columns and generation of accounts with a non-null generation."""
    return labelled.filter(F.col("generation").isNotNull()).select(
        *ACCOUNT_KEY_COLUMNS, "generation"
    )
