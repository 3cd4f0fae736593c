"""Sales reports showing each account's sales and position in the sponsor hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import has_status
from branchwise.functions.campaigns import in_campaign_range
from branchwise.functions.text import indent_name, format_path
from branchwise.inputs import Inputs
from branchwise.operators.downlines import Downlines
from branchwise.operators.ordered import global_sort
from branchwise.operators.sales import join_sales
from branchwise.operators.toplines import Toplines
from branchwise.plans.downlines.starts import (
    report_cyclic_starts,
    resolve_roster_and_starts,
)
from branchwise.rules import REPORT_LEVELS, REPORT_RANGE
from branchwise.scratch import new_scratch_path
from branchwise.session import run_concurrently
from branchwise.sources.tables import SortedTextTable
from branchwise.sources.warehouse import Warehouse

REPORT_SCHEMA = (
    "campaign bigint, id bigint, account_key bigint, nom string, qv decimal(18,2), "
    "sponsor_id bigint, sponsor_name string, root_sponsor_name string, topline_calculated bigint, "
    "lineage_ids string, niveau int, qv_dtc decimal(18,2)"
)


def hierarchical_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    start_ids: Sequence[int] | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
    max_level: int = REPORT_LEVELS,
    statuses: Sequence[str] | None = None,
    warehouse: Warehouse | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return direct sales for each start account's downline, limited to ``max_level``.

    The output has one row per start account, campaign, member and sales record, sorted by level
    within each downline. Members with no sales or with a status outside ``statuses`` are excluded
    without pruning their descendants. Start accounts with a cycle within the depth limit are
    written to ``cyclic_starts`` and fail a ``strict`` run. If ``warehouse`` is set, sales are
    fetched from it for the included members only.
    """
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaign_range(campaign_range)
    roster = inputs.table("accounts").filter(campaign_filter)
    roster, starts = resolve_roster_and_starts(inputs, roster, start_ids, max_level)
    downlines = build_report_downlines(roster, starts, max_level)
    accounts = downlines.accounts
    filtered_accounts = (
        accounts if statuses is None else accounts.filter(has_status(statuses))
    )
    sales = (
        warehouse.fetch_for(downlines.members(filtered_accounts))
        if warehouse
        else inputs.sales(campaign_filter)
    )
    report, _ = run_concurrently(
        spark,
        lambda: build_sales_report(downlines, filtered_accounts, sales),
        lambda: report_cyclic_starts(downlines.cyclic_starts(), output_dir, strict),
    )
    return global_sort(report, "campaign", "topline_calculated", "niveau", "id")


def build_report_downlines(
    roster: DataFrame, starts: DataFrame, max_level: int = REPORT_LEVELS
) -> Downlines:
    """Build downlines with the sponsor and root names required by :func:`build_sales_report`."""
    name_columns = ["account_name"]
    return Downlines(
        roster, starts, max_level, name_columns, name_columns, validate=False
    )


def build_sales_report(
    downlines: Downlines, accounts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build the report rows for ``accounts``. ``topline_calculated`` is the start account id."""
    return downlines.members(join_sales(accounts, sales)).select(
        "campaign",
        "id",
        "account_key",
        indent_name("account_name", "level").alias("nom"),
        "qv",
        "sponsor_id",
        F.col("parent_account_name").alias("sponsor_name"),
        F.col("root_account_name").alias("root_sponsor_name"),
        F.col("root_id").alias("topline_calculated"),
        format_path(F.col("path")).alias("lineage_ids"),
        F.col("level").alias("niveau"),
        "qv_dtc",
    )


def topline_sales_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
) -> DataFrame:
    """Write sales for all levels of every branch as CSV, partitioned by campaign.

    Reruns overwrite the partitions in ``campaign_range``. Returns the rows read back from the files.
    """
    output_dir = output_dir or new_scratch_path(spark, "branch-sales")
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaign_range(campaign_range)
    accounts = inputs.accounts(
        "sponsor_id", "account_key", "account_name", "qv", where=campaign_filter
    )
    account_sales = join_sales(accounts, inputs.sales(where=campaign_filter))
    report = (
        Toplines(inputs.roster("sponsor_id", where=campaign_filter), paths=True)
        .labelled(account_sales)
        .filter(F.col("topline_id").isNotNull())
        .select(
            "campaign",
            "topline_id",
            "id",
            F.col("generation").alias("niveau"),
            indent_name("account_name", "generation").alias("nom"),
            format_path(F.col("path")).alias("lineage_ids"),
            "qv",
            "qv_dtc",
        )
    )
    sort_columns = ["topline_id", "niveau", "id"]
    output_table = SortedTextTable(
        spark, f"{output_dir}/branch_sales", report.schema, sort_columns
    )
    campaign_codes = range(campaign_range[0], campaign_range[1] + 1)
    output_table.replace(report, campaign_codes)
    return output_table.read(campaign_codes)
