"""Per-row time window aggregates that avoid the row explosion of a range join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.amounts import total
from branchwise.functions.times import add_duration
from branchwise.operators.activity import deduplicate_orders
from branchwise.operators.joins import lookup
from branchwise.operators.ordered import with_running_aggregates


def with_orders_in_window(
    events: DataFrame,
    orders: DataFrame,
    start_column: str,
    duration: timedelta,
    key: str = "account_key",
) -> DataFrame:
    """Add the ``order_count``, ``qv`` and ``first_ordered_at`` of each event's matching orders.

    Events must be distinct. An order matches if it has the event's ``key`` and was placed in
    ``[start_column, start_column + duration)``. Both window bounds are sorted together with the
    key's orders, and the result is the reverse running total at the start minus that at the end.
    The cost per key is therefore the sum of its event and order counts, not their product.
    """
    matching_orders = lookup(orders, events.select(key).distinct(), [key], "left_semi")
    unique_orders = deduplicate_orders(
        matching_orders, key, "ordered_at", "qv"
    ).withColumns({"_at": F.col("ordered_at"), "_orders": F.lit(1)})
    window_bounds = F.posexplode(
        F.array(start_column, add_duration(start_column, duration))
    ).alias("_end", "_at")
    timeline = with_running_aggregates(
        unique_orders.unionByName(
            events.select("*", window_bounds), allowMissingColumns=True
        ),
        key=[key],
        order=[F.desc("_at"), F.desc_nulls_last("order_id")],
        sums={"_later_orders": "_orders", "_later_qv": "qv"},
        minimums={"_next_order": "ordered_at"},
    )
    sign = 1 - 2 * F.col("_end")
    order_count = F.sum(sign * F.col("_later_orders"))
    return (
        timeline.filter(F.col("_end").isNotNull())
        .groupBy(*events.columns)
        .agg(
            order_count.alias("order_count"),
            total(sign * F.col("_later_qv")).alias("qv"),
            F.when(order_count > 0, F.min("_next_order")).alias("first_ordered_at"),
        )
    )
