"""Order activity reports. A sales key is active in each campaign where it has a booked order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.amounts import (
    cast_to_total_type,
    zero_if_null,
    safe_ratio,
    total,
)
from branchwise.inputs import Inputs
from branchwise.operators.activity import (
    inactives,
    newcomers,
    get_order_activity,
    compute_streaks,
)
from branchwise.scratch import materialize

NEWCOMERS_SCHEMA = (
    "account_key bigint, campaign bigint, first_ordered_at timestamp, order_count bigint, "
    "qv decimal(28,2)"
)
INACTIVES_SCHEMA = (
    "campaign bigint, account_key bigint, previous_campaign bigint, previous_orders bigint, "
    "previous_qv decimal(28,2)"
)


def campaign_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales key with the campaign of its first order, for welcome calls."""
    return newcomers(_load_order_activity(Inputs(spark, data_dir)))


def campaign_inactives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys active in the previous campaign but not the current one, for inside sales."""
    inputs = Inputs(spark, data_dir)
    return inactives(_load_order_activity(inputs), inputs.calendar)


def campaign_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactivated sales keys with the lengths of the inactive gap and the following streak.

    A cancelled campaign does not count as missed, so streaks starting right after one are excluded.
    """
    inputs = Inputs(spark, data_dir)
    reactivations = compute_streaks(_load_order_activity(inputs)).filter(
        F.col("last_active_campaign").isNotNull()
    )
    return (
        inputs.calendar.with_code(reactivations, "missed_campaign", offset=-1)
        .filter(F.col("missed_campaign").isNotNull())
        .select(
            "account_key",
            "campaign",
            "last_active_campaign",
            "periods_away",
            "streak_length",
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each first-order cohort in its first campaign and all later ones."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs.calendar
    key_columns = ["cohort_campaign", "campaign"]
    cohort_activity = materialize(
        _load_order_activity(inputs)
        .withColumn(
            "cohort_campaign", F.min("campaign").over(Window.partitionBy("account_key"))
        )
        .groupBy(*key_columns)
        .agg(F.count("*").alias("active_accounts"), total("qv").alias("qv"))
    )
    campaign_codes = calendar.periods.agg(F.collect_list("campaign")).scalar()
    cohort_grid = (
        cohort_activity.filter(F.col("campaign") == F.col("cohort_campaign"))
        .select("cohort_campaign", F.col("active_accounts").alias("cohort_size"))
        .withColumn("codes", campaign_codes)
        .withColumn("campaign", F.explode("codes"))
        .filter(F.col("campaign") >= F.col("cohort_campaign"))
    )
    grid_with_ordinals = calendar.with_ordinal(
        calendar.with_ordinal(cohort_grid), "cohort_id", "cohort_campaign"
    )
    return grid_with_ordinals.join(cohort_activity, key_columns, "left").select(
        *key_columns,
        (F.col("campaign_id") - F.col("cohort_id")).alias("periods_since"),
        "cohort_size",
        zero_if_null("active_accounts").alias("active_accounts"),
        cast_to_total_type("qv").alias("qv"),
        safe_ratio(zero_if_null("active_accounts"), F.col("cohort_size")).alias(
            "retention"
        ),
    )


def _load_order_activity(inputs: Inputs) -> DataFrame:
    return get_order_activity(inputs.table("account_orders"), inputs.calendar)
