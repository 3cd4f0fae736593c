"""Match sign-ups to subsequent orders with a stream-stream join in which either side may be late.

Both sides are buffered in the state store by sales key and time slot, with no watermark, so a
micro-batch reads only the state that its own rows can match. Rows that share a join key within an
Arrow batch are packed into one array. A hot key with many sign-ups and orders therefore produces few
array pairs, and each pair is resolved by sorting its rows instead of cross joining them.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.times import add_duration
from branchwise.operators.changes import SIGN_UP
from branchwise.operators.timeframes import with_orders_in_window
from branchwise.rules import CAMPAIGN_DAYS
from branchwise.session import run_concurrently
from branchwise.streaming.journal import sum_by_key
from branchwise.streaming.ledger import read_deduplicated_orders, order_time_slot
from branchwise.streaming.run import StreamSource, ResultSpec, StreamRun

# Orders placed within this window after a sign-up are attributed to it.
SIGNUP_WINDOW = timedelta(days=CAMPAIGN_DAYS)
# A key's orders are salted across this many buckets per slot, and its sign-ups are replicated to all
# of them. Existing checkpoints depend on this value.
SALT_BUCKETS = 8

_SIGNUP_COLUMNS = ("change_id", "id", "account_key")
_JOIN_KEY = ["account_key", "slot", "part"]

SIGNUPS = ResultSpec(
    "signup_orders",
    "signups",
    "change_id bigint, id bigint, account_key bigint, order_count bigint, qv decimal(28,2), "
    "first_ordered_at timestamp",
    sum_by_key(_SIGNUP_COLUMNS, least=["first_ordered_at"]),
    by=None,
)


def stream_signup_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain order totals for each sign-up's sales key over the 14 days after the sign-up.

    Either stream may lag by any amount. An order is counted once per sign-up, in the micro-batch
    where the later of the two arrives.
    """
    run = StreamRun(spark, data_dir, SIGNUPS.job, output_dir, feed, mode="append")
    totals = SIGNUPS.journal(spark, run.output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A sign-up and an order join at most once, so one id from each array identifies the pair.
        pair_key = F.expr("struct(signups[0].change_id, orders[0].order_id) AS meeting")
        sides = (
            batch_df.select(pair_key, F.inline(side)) for side in ("signups", "orders")
        )
        increments = with_orders_in_window(
            *sides, "changed_at", SIGNUP_WINDOW, key="meeting"
        )
        new_signups = batch_df.dropna(subset="change_id").withColumns(
            {"order_count": F.lit(0), "qv": F.lit(0)}
        )
        updates = (
            df.to(totals.schema)
            for df in (new_signups, increments.filter("order_count > 0"))
        )
        totals.add(DataFrame.unionByName(*updates), batch_id)

    orders, changes = run_concurrently(
        spark,
        lambda: read_deduplicated_orders(run),
        lambda: run.open("account_changes"),
    )
    signups = changes.filter(F.col("op") == SIGN_UP).select(
        *_SIGNUP_COLUMNS, "changed_at"
    )
    joined = _bucket_signups(signups.dropDuplicates(["change_id"])).join(
        _bucket_orders(orders), _JOIN_KEY
    )
    run.consume(
        signups.unionByName(joined.drop(*_JOIN_KEY), allowMissingColumns=True),
        process_batch,
    )
    return SIGNUPS.read(spark, run.output_dir)


def _bucket_signups(signups: DataFrame) -> DataFrame:
    slots = F.sequence(
        order_time_slot("changed_at"),
        order_time_slot(add_duration("changed_at", SIGNUP_WINDOW)),
    )
    replicated = signups.withColumn("slot", F.explode(slots)).withColumn(
        "part", F.explode(F.lit(list(range(SALT_BUCKETS))))
    )
    return _pack_by_join_key(replicated, signups.columns, "signups")


def _bucket_orders(orders: DataFrame) -> DataFrame:
    salted = orders.withColumn("part", F.pmod(F.hash("order_id"), F.lit(SALT_BUCKETS)))
    return _pack_by_join_key(salted, ["order_id", "ordered_at", "qv"], "orders")


def _pack_by_join_key(
    df: DataFrame, columns: list[str], output_column: str
) -> DataFrame:
    """Collect the rows of each Arrow batch into one array of structs per join key."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(_JOIN_KEY, use_threads=False)
            yield from grouped.aggregate(
                [(column, "list") for column in columns]
            ).to_batches()

    keyed_df = df.dropna(subset="account_key").select(
        *dict.fromkeys(_JOIN_KEY + columns)
    )
    template_df = keyed_df.select(
        *_JOIN_KEY, *(F.array(column).alias(f"{column}_list") for column in columns)
    )
    zipped = F.arrays_zip(
        *(F.col(f"{column}_list").alias(column) for column in columns)
    )
    return keyed_df.mapInArrow(pack_batches, template_df.schema.toNullable()).select(
        *_JOIN_KEY, zipped.alias(output_column)
    )
