"""Volume rollups over each account's downline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import (
    cast_to_total_type,
    zero_if_null,
    safe_ratio,
    total,
)
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.rollup import Rollup
from branchwise.operators.sales import with_sales_total
from branchwise.rules import REPORT_LEVELS


def group_volume(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Aggregate headcount, depth, volume and direct sales over each account's full downline."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.accounts(
        "sponsor_id", "account_key", "qv", where=in_campaigns(campaigns)
    )
    accounts_with_sales = with_sales_total(
        accounts, inputs.sales(where=in_campaigns(campaigns))
    )
    measures = ("size", "depth", "qv", "qv_dtc")
    groups = Rollup(accounts_with_sales, ["qv", "qv_dtc"], validate=False).groups()
    return groups.select(
        *ACCOUNT_KEY_COLUMNS, *(F.col(name).alias(f"group_{name}") for name in measures)
    )


def level_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    campaigns: Campaigns = None,
    max_level: int = REPORT_LEVELS,
) -> DataFrame:
    """Compute each sponsor's account count and volume per downline level, up to ``max_level``."""
    roster = Inputs(spark, data_dir).roster(
        "sponsor_id", "qv", where=in_campaigns(campaigns)
    )
    downline_levels = range(2, max_level + 1)

    def get_level_value(level: int, column: str) -> Column:
        return zero_if_null(F.max(F.when(F.col("level") == level, F.col(column))))

    return (
        Rollup(roster, ["qv"], max_level)
        .levels()
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            get_level_value(1, "qv").cast("decimal(18,2)").alias("own_qv"),
            *(
                get_level_value(level, "size").alias(f"accounts_{level}")
                for level in downline_levels
            ),
            *(
                get_level_value(level, "qv").alias(f"qv_{level}")
                for level in downline_levels
            ),
        )
        .filter(F.col("accounts_2") > 0)
    )


def leg_balance(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Find each sponsor's highest-volume leg and its share of the total downline volume.

    A leg is a direct recruit together with its downline. Ties are broken by the smallest id.
    """
    roster = Inputs(spark, data_dir).roster(
        "sponsor_id", "qv", where=in_campaigns(campaigns)
    )
    sort_key = F.struct("qv", F.bitwise_not("id").alias("smallest_first"), "id", "size")
    return (
        Rollup(roster, ["qv"])
        .legs()
        .groupBy("campaign", "sponsor_id")
        .agg(
            F.count("*").alias("leg_count"),
            total("qv").alias("qv"),
            F.max(sort_key).alias("best"),
        )
        .select(
            "campaign",
            F.col("sponsor_id").alias("id"),
            "leg_count",
            F.col("best.id").alias("best_leg_id"),
            F.col("best.size").alias("best_leg_size"),
            F.col("best.qv").alias("best_leg_qv"),
            cast_to_total_type(F.col("qv") - F.col("best.qv")).alias("other_legs_qv"),
            safe_ratio(F.col("best.qv"), F.col("qv")).alias("best_leg_share"),
        )
    )
