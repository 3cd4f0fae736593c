"""Attribute each return to the campaign, account and branch of the original sale.

A return record references two orders, the refund and the purchase, and the three may arrive in any
order. Records and orders are buffered in the state store by order id, so a micro-batch reads only
the state that matches its own join keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators.joins import lookup, adaptive_semi_join
from branchwise.operators.sales import SALES_KEY
from branchwise.session import run_concurrently
from branchwise.streaming.ledger import key_toplines, read_deduplicated_orders
from branchwise.streaming.run import StreamSource, ResultSpec, StreamRun

_REFUND, _PURCHASE = range(2)
_ORDER_COLUMNS = ("account_key", "qv", "ordered_at")
_SALE_COLUMNS = ("campaign", "id", "topline_id")
_ORDER_FIELDS = "account_key bigint, qv decimal(18,2), ordered_at timestamp"
_SALE_FIELDS = "campaign bigint, id bigint, topline_id bigint"


def _resolve_return_outcomes(findings: DataFrame) -> DataFrame:
    """Merge the refund and purchase matched to each return and derive its outcome."""
    refund = F.col("refund")
    purchase = F.col("purchase")
    is_charged = (
        (refund["account_key"] == purchase["account_key"])
        & (refund["qv"] < 0)
        & (purchase["qv"] > 0)
        & (purchase["ordered_at"] <= refund["ordered_at"])
    )
    outcome = F.when(refund.isNull() | purchase.isNull(), "unmatched").when(
        is_charged, "charged"
    )
    charge_columns = {name: purchase[name] for name in _SALE_COLUMNS} | {
        "qv": refund["qv"]
    }
    return (
        findings.groupBy("return_order_id")
        .agg(F.max(refund).alias("refund"), F.max(purchase).alias("purchase"))
        .withColumn("outcome", outcome.otherwise("invalid"))
        .withColumns(
            {name: F.when(is_charged, value) for name, value in charge_columns.items()}
        )
    )


RETURNS = ResultSpec(
    "return_attribution",
    "returns",
    f"return_order_id bigint, outcome string, {_SALE_FIELDS}, qv decimal(18,2), "
    f"refund struct<{_ORDER_FIELDS}>, purchase struct<{_ORDER_FIELDS}, {_SALE_FIELDS}>",
    _resolve_return_outcomes,
    by=None,
    shown=lambda df: df.drop("refund", "purchase"),
)


def stream_return_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Join returns to their original purchases and charge each to the selling account.

    A return is ``unmatched`` until both of its orders have arrived. It is then ``charged`` if it
    refunds a purchase with the same sales key and an equal or earlier timestamp, and ``invalid``
    otherwise. The charge goes to the purchase's campaign, the lowest account id that held the key
    in that campaign, and that account's topline.
    """
    run = StreamRun(spark, data_dir, RETURNS.job, output_dir, feed, mode="append")
    returns = RETURNS.journal(spark, run.output_dir)
    orders, return_records, key_owners = run_concurrently(
        spark,
        lambda: read_deduplicated_orders(run),
        lambda: run.open("order_returns"),
        lambda: key_toplines(run),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_purchase = F.col("role") == _PURCHASE
        purchases = batch_df.filter(is_purchase)
        sellers = adaptive_semi_join(
            key_owners.read(key_owners.partitions_of(purchases)), purchases, SALES_KEY
        )
        updates = lookup(batch_df, sellers, SALES_KEY).select(
            "return_order_id",
            F.when(F.col("role") == _REFUND, F.struct(*_ORDER_COLUMNS)).alias("refund"),
            F.when(is_purchase, F.struct(*_ORDER_COLUMNS, *_SALE_COLUMNS)).alias(
                "purchase"
            ),
        )
        returns.add(updates, batch_id)

    exploded_ids = F.posexplode(F.array("return_order_id", "reversed_order_id")).alias(
        "role", "order_id"
    )
    order_refs = return_records.dropDuplicates(["return_order_id"]).select(
        "return_order_id", exploded_ids
    )
    matched_orders = order_refs.dropna().join(
        orders.select("order_id", "campaign", *_ORDER_COLUMNS), "order_id"
    )
    run.consume(
        return_records.unionByName(matched_orders, allowMissingColumns=True),
        process_batch,
    )
    return RETURNS.read(spark, run.output_dir)
