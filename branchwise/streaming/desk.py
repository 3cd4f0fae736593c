"""Streaming job that tracks first orders for the welcome desk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.session import run_concurrently
from branchwise.streaming.journal import latest
from branchwise.streaming.run import StreamSource, ResultSpec, StreamRun

FIRST_ORDERS = ResultSpec(
    "newcomers",
    "first_orders",
    "account_key bigint, order_id bigint, ordered_at timestamp, campaign bigint, channel string, "
    "qv decimal(18,2), batch bigint",
    latest("account_key"),
    by=None,
    shown=lambda df: df.drop("batch"),
)


def stream_newcomers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource()
) -> DataFrame:
    """Maintain and return the earliest order by event time for each sales key.

    Each key is also written to ``welcome_list`` once, when it is first seen.
    """
    run = StreamRun(spark, data_dir, FIRST_ORDERS.job, output_dir, feed)
    journal = FIRST_ORDERS.journal(spark, run.output_dir)

    def write_first_orders(updates_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: run.log(
                "welcome_list", updates_df.filter("is_new").drop("is_new"), batch_id
            ),
            lambda: journal.add(updates_df, batch_id),
        )

    # current_timestamp() is constant within a micro-batch, so it identifies each order's batch.
    order_struct = F.struct("ordered_at", "order_id", "campaign", "channel", "qv")
    first_orders = (
        run.open("account_orders")
        .dropna(subset="account_key")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("account_key")
        .agg(
            F.min(order_struct).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    run.consume(
        first_orders.select("account_key", "first.*", "is_new"), write_first_orders
    )
    return FIRST_ORDERS.read(spark, run.output_dir)
