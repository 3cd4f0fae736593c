"""Streaming order totals per sales key, per branch and day, and per sponsor."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import zero_if_null, total
from branchwise.functions.times import add_duration, utc_date
from branchwise.operators.chains import attach_chain, build_sponsor_chains
from branchwise.operators.climb import get_sponsors
from branchwise.operators.joins import lookup, adaptive_semi_join
from branchwise.operators.sales import SALES_KEY, get_key_owners
from branchwise.rules import REPORT_LEVELS
from branchwise.session import run_concurrently
from branchwise.streaming.journal import sum_by_key
from branchwise.streaming.ledger import key_toplines, read_deduplicated_orders
from branchwise.streaming.run import StreamSource, ResultSpec, StreamRun

LATENESS_THRESHOLD = timedelta(hours=24)

CAMPAIGN_VOLUME = ResultSpec(
    "campaign_volume",
    "totals",
    "campaign bigint, account_key bigint, order_count bigint, return_count bigint, "
    "qv decimal(28,2), last_ordered_at timestamp",
    sum_by_key(SALES_KEY, greatest=["last_ordered_at"]),
)
TOPLINE_DAILY = ResultSpec(
    "topline_daily",
    "totals",
    "slot bigint, order_date date, topline_id bigint, order_count bigint, late_orders bigint, "
    "qv decimal(28,2)",
    sum_by_key(["slot", "order_date", "topline_id"]),
    by="slot",
    shown=lambda df: df.drop("slot"),
)
UPLINE_CREDIT = ResultSpec(
    "upline_credit",
    "totals",
    "campaign bigint, id bigint, own_orders bigint, own_qv decimal(28,2), downline_orders bigint, "
    "downline_qv decimal(28,2)",
    sum_by_key(ACCOUNT_KEY_COLUMNS),
)


def stream_campaign_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain order counts, return counts and volume per sales key and campaign.

    Orders with a null key or an unknown campaign are logged to ``ignored_orders`` with the reason.
    """
    run = StreamRun(spark, data_dir, CAMPAIGN_VOLUME.job, output_dir, feed)
    calendar = run.inputs.calendar
    totals = CAMPAIGN_VOLUME.journal(spark, run.output_dir)
    rejection_reason = F.when(F.col("account_key").isNull(), "null_account_key").when(
        F.col("campaign_id").isNull(), "unknown_campaign"
    )

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        validated = calendar.with_ordinal(orders).select(
            *orders.columns, rejection_reason.alias("reason")
        )
        increments = validated.filter(F.col("reason").isNull()).withColumns(
            {
                "order_count": F.lit(1),
                "return_count": F.when(F.col("qv") < 0, 1).otherwise(0),
                "qv": zero_if_null("qv"),
                "last_ordered_at": F.col("ordered_at"),
            }
        )
        run_concurrently(
            spark,
            lambda: run.log(
                "ignored_orders",
                validated.filter(F.col("reason").isNotNull()),
                batch_id,
            ),
            lambda: totals.add(increments, batch_id),
        )

    run.consume(read_deduplicated_orders(run), process_batch)
    return CAMPAIGN_VOLUME.read(spark, run.output_dir)


def stream_topline_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain order totals per branch and UTC day; a late order updates the day it was placed.

    Orders with no matching account, or whose account has no topline, are grouped under a null topline.
    """
    run = StreamRun(spark, data_dir, TOPLINE_DAILY.job, output_dir, feed)
    totals = TOPLINE_DAILY.journal(spark, run.output_dir)
    toplines = key_toplines(run)

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > add_duration("ordered_at", LATENESS_THRESHOLD)
        matched_toplines = adaptive_semi_join(
            toplines.read(toplines.partitions_of(orders)), orders, SALES_KEY
        )
        increments = lookup(orders, matched_toplines, SALES_KEY).withColumns(
            {
                "order_date": utc_date("ordered_at"),
                "order_count": F.lit(1),
                "late_orders": is_late.cast("int"),
                "qv": zero_if_null("qv"),
            }
        )
        totals.add(increments, batch_id)

    run.consume(read_deduplicated_orders(run), process_batch)
    return TOPLINE_DAILY.read(spark, run.output_dir)


def stream_upline_credit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
    max_level: int = REPORT_LEVELS,
) -> DataFrame:
    """Credit each order to its account and upline sponsors, up to ``max_level`` accounts in total.

    Orders whose key matches no account in their campaign are logged to ``unmatched_orders``.
    """
    run = StreamRun(spark, data_dir, UPLINE_CREDIT.job, output_dir, feed)
    totals = UPLINE_CREDIT.journal(spark, run.output_dir)
    schema = "campaign bigint, account_key bigint, chain array<bigint>"
    uplines = run.table("key_uplines", schema, order=["account_key"])
    accounts = run.inputs.accounts("sponsor_id", "account_key")
    chains = build_sponsor_chains(
        get_sponsors(run.inputs.roster("sponsor_id")), max_level
    )
    key_owners = attach_chain(get_key_owners(accounts, "sponsor_id"), chains)
    uplines.replace(
        key_owners.select(*SALES_KEY, F.slice("chain", 1, max_level).alias("chain"))
    )

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        matched_uplines = adaptive_semi_join(
            uplines.read(uplines.partitions_of(orders)), orders, SALES_KEY
        )
        is_own = F.col("distance") == 0
        increments = (
            orders.groupBy(*SALES_KEY)
            .agg(F.count("*").alias("orders"), total("qv").alias("qv"))
            .join(matched_uplines, SALES_KEY)
            .select("*", F.posexplode("chain").alias("distance", "id"))
            .withColumns(
                {
                    f"{prefix}_{measure}": F.when(condition, F.col(measure)).otherwise(
                        0
                    )
                    for prefix, condition in (("own", is_own), ("downline", ~is_own))
                    for measure in ("orders", "qv")
                }
            )
        )
        run_concurrently(
            spark,
            lambda: run.log(
                "unmatched_orders",
                lookup(orders, matched_uplines, SALES_KEY, "anti"),
                batch_id,
            ),
            lambda: totals.add(increments, batch_id),
        )

    run.consume(read_deduplicated_orders(run), process_batch)
    return UPLINE_CREDIT.read(spark, run.output_dir)
