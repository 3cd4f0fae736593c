"""Summary metrics by branch and campaign."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.amounts import safe_ratio, total
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.sales import with_sales_total
from branchwise.operators.toplines import BRANCH_KEY, Toplines, assign_toplines
from branchwise.scratch import materialize


def topline_summary(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Aggregate account count, depth, volume and direct sales per branch (null for orphans)."""
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaigns(campaigns)
    roster = inputs.roster("sponsor_id", "account_key", "qv", where=campaign_filter)
    return (
        with_sales_total(assign_toplines(roster), inputs.sales(where=campaign_filter))
        .groupBy(*BRANCH_KEY)
        .agg(
            F.count("*").alias("account_count"),
            F.count("qv_dtc").alias("selling_accounts"),
            F.max("generation").alias("max_generation"),
            total("qv").alias("qv"),
            total("qv_dtc").alias("qv_dtc"),
        )
    )


def topline_top_sellers(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None, places: int = 10
) -> DataFrame:
    """Return the top ``places`` accounts by positive volume in each branch.

    Each map task keeps only its local top ``places`` rows per branch, and branch totals are
    aggregated separately, so no task has to hold an entire branch.
    """
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaigns(campaigns)
    accounts = inputs.accounts(
        "sponsor_id", "account_name", "qv", where=campaign_filter
    )
    sellers = materialize(
        Toplines(inputs.roster("sponsor_id", where=campaign_filter))
        .labelled(accounts.filter(F.col("qv") > 0))
        .filter(F.col("topline_id").isNotNull())
    )
    seller_rank = F.row_number().over(
        Window.partitionBy(*BRANCH_KEY).orderBy(F.desc("qv"), "id")
    )
    top_sellers = sellers.withColumn("place", seller_rank).filter(
        F.col("place") <= places
    )
    branch_totals = sellers.groupBy(*BRANCH_KEY).agg(total("qv").alias("branch_qv"))
    branch_share = safe_ratio(F.col("qv"), F.col("branch_qv")).alias("branch_share")
    return top_sellers.join(branch_totals, BRANCH_KEY).select(
        *BRANCH_KEY, "place", "id", "account_name", "generation", "qv", branch_share
    )


def generation_rollup(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Roll up account count and volume by campaign, generation and badge.

    ``grain`` distinguishes nulls in subtotal and grand total rows from a missing generation or badge.
    """
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster(
        "sponsor_id", "badge_title", "qv", where=in_campaigns(campaigns)
    )
    dimensions = ["campaign", "generation", "badge_title"]
    grain = (
        F.when(F.grouping("campaign") == 1, "total")
        .when(F.grouping("generation") == 1, "campaign")
        .when(F.grouping("badge_title") == 1, "generation")
        .otherwise("badge")
    )
    return (
        assign_toplines(roster)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("accounts"), total("qv").alias("volume"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("accounts").alias("account_count"),
            total("volume").alias("qv"),
        )
        .select("grain", *dimensions, "account_count", "qv")
    )
