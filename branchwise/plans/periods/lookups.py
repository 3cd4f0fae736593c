"""Calendar lookups for whole tables. Unmatched rows get null, or raise in ``strict`` mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.times import utc_date
from branchwise.inputs import Inputs
from branchwise.operators.activity import deduplicate_orders
from branchwise.operators.joins import lookup
from branchwise.rules import CAMPAIGNS_PER_YEAR


def campaign_to_id(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Add the campaign ordinal to each sales row."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.table("campaign_sales")
    return inputs.calendar.with_ordinal(sales, campaign="yyyycc", strict=strict)


def campaign_from_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int = -CAMPAIGNS_PER_YEAR,
    strict: bool = False
) -> DataFrame:
    """Add the campaign ``offset`` periods away to each sales row; defaults to one year earlier."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.calendar.with_ordinal(
        inputs.table("campaign_sales"), campaign="yyyycc"
    )
    return inputs.calendar.with_code(sales, "offset_campaign", offset, strict=strict)


def campaign_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int | None = None,
    strict: bool = False
) -> DataFrame:
    """Shift each request's campaign by its ``campaign_diff``, or by ``offset`` if given."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("report_requests").select(
        "request_id", "campaign", "campaign_diff"
    )
    requests_with_ordinal = inputs.calendar.with_ordinal(
        requests, "origin_id", strict=strict
    )
    periods = F.col("campaign_diff") if offset is None else offset
    return inputs.calendar.with_code(
        requests_with_ordinal, "shifted_campaign", periods, "origin_id", strict
    )


def order_campaign_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to a campaign by UTC date and compute the offset to its booked campaign."""
    inputs = Inputs(spark, data_dir)
    dated_orders = inputs.table("account_orders").withColumn(
        "day", utc_date("ordered_at")
    )
    orders = inputs.calendar.with_ordinal(
        deduplicate_orders(dated_orders, "campaign", "day"), "booked_id"
    )
    booked_orders = orders.withColumnRenamed("campaign", "booked_campaign")
    return lookup(booked_orders, inputs.calendar.days(), ["day"]).select(
        "order_id",
        "booked_campaign",
        F.col("campaign").alias("dated_campaign"),
        (F.col("booked_id") - F.col("campaign_id")).alias("periods_apart"),
    )
