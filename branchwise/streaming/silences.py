"""Inactivity alerts for sales keys that stop ordering, corrected for arbitrarily late orders.

A gap long enough to raise an alert cannot fit inside one time slot, so it always crosses a slot
boundary. The slots are the leaves of a fixed tree, and for every key and node a built-in streaming
aggregation tracks the first and last order in each child. The paths to two consecutive non-empty
slots diverge at exactly one node, whose row is enough to compute the gap between them. An order
therefore updates one row per level and needs no lookups, however distant the key's other orders are.

The gap after a key's latest order is open-ended. It is tracked by a timer in an index partitioned by
day, from which a micro-batch reads only the timers that have just expired in event time.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators.roster import first_per_key
from branchwise.session import run_concurrently
from branchwise.sources import files
from branchwise.streaming.ledger import SLOT_LENGTH, order_time_slot
from branchwise.streaming.run import StreamSource, ResultSpec, StreamRun

# A gap longer than this raises an alert. The threshold must be at least one slot long.
INACTIVITY_THRESHOLD = SLOT_LENGTH

# Six levels with a fan-out of sixteen cover every slot that a timestamp can fall into.
_CHILD_BITS, _LEVELS = 4, 6
# The open gap after a key's latest order is stored as an extra tree level.
_OPEN_GAP_LEVEL = _LEVELS
_NODE_KEY = ("account_key", "level", "node")

# A task holds every node that it updates in memory, so the task count scales with the batch size.
# State partitions can handle more orders because each node belongs to only one partition.
ORDERS_PER_TASK = 100_000
ORDERS_PER_STATE_PARTITION = 250_000

# Times are stored as microseconds so that Parquet predicate pushdown can skip data.
_SILENCE, _DAY = (
    duration // timedelta(microseconds=1)
    for duration in (INACTIVITY_THRESHOLD, timedelta(1))
)
_MIN_TIMESTAMP_MICROS = -(1 << 63)
_TIMER_SCHEMA = "account_key bigint, latest bigint, day bigint"


def _resolve_latest_nodes(nodes: DataFrame) -> DataFrame:
    """Return the latest version of each node.

    Timers are never cancelled, so a timer's alert is superseded here if its key has ordered again.
    """
    return first_per_key(nodes, _NODE_KEY, [F.desc("latest"), F.desc("batch")])


def _explode_alerts(nodes: DataFrame) -> DataFrame:
    return nodes.select("account_key", F.inline("alerts")).select(
        "account_key",
        F.timestamp_micros("since").alias("last_ordered_at"),
        F.timestamp_micros(F.col("since") + _SILENCE).alias("alert_at"),
        F.timestamp_micros("until").alias("resumed_at"),
    )


ALERTS = ResultSpec(
    "inactivity_alerts",
    "alerts",
    "account_key bigint, level int, node bigint, latest bigint, "
    "alerts array<struct<since bigint, until bigint>>, batch bigint",
    _resolve_latest_nodes,
    by=None,
    shown=_explode_alerts,
)


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Raise an alert when a key is inactive for two campaign lengths; close it on the next order.

    The current event time is the latest order timestamp across all keys. A late order that falls in
    a gap retracts or corrects that gap's alert. A micro-batch processes only its own keys and those
    whose timers expire.
    """
    run = StreamRun(spark, data_dir, ALERTS.job, output_dir, feed)
    alerts = ALERTS.journal(spark, run.output_dir)
    timers = run.journal(
        "timers", _TIMER_SCHEMA, _get_latest_timers, by="day", order=["latest"]
    )

    def process_batch(affected_nodes: DataFrame, batch_id: int) -> None:
        previous_cutoff, cutoff = _get_inactivity_cutoffs(run, affected_nodes, batch_id)
        nodes = affected_nodes.dropna(subset="account_key")
        latest_orders = nodes.filter(F.col("level") == _LEVELS - 1).select(
            "account_key", "latest"
        )
        expired_timers = timers.unresolved(
            range(previous_cutoff // _DAY, cutoff // _DAY + 1), before=batch_id
        ).filter(
            F.col("latest").between(
                previous_cutoff, max(cutoff - 1, _MIN_TIMESTAMP_MICROS)
            )
        )
        open_alerts = _build_open_gap_alerts(
            latest_orders.unionByName(expired_timers.drop("day")), cutoff
        )
        run_concurrently(
            spark,
            lambda: alerts.add(
                _build_closed_gap_alerts(nodes).unionByName(open_alerts), batch_id
            ),
            lambda: timers.add(
                latest_orders.filter(F.col("latest") >= cutoff), batch_id
            ),
        )

    rows_per_batch = run.batch_rows("account_orders")
    run.spread_state(math.ceil(rows_per_batch / ORDERS_PER_STATE_PARTITION))
    run.consume(
        _get_affected_nodes(
            _repartition_large_batch(run.open("account_orders"), rows_per_batch)
        ),
        process_batch,
    )
    return ALERTS.read(spark, run.output_dir)


def _repartition_large_batch(orders: DataFrame, rows_per_batch: int) -> DataFrame:
    """Repartition a large batch to limit the rows per task, while the rows are still narrow.

    A key's orders are co-located only within an input split, so a hot key is spread over many tasks.
    """
    if rows_per_batch <= ORDERS_PER_TASK:
        return orders
    num_cores = orders.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(rows_per_batch / ORDERS_PER_TASK / num_cores) * num_cores
    projected = orders.select(
        "account_key", "ordered_at", F.spark_partition_id().alias("split")
    )
    return projected.repartition(num_partitions, "account_key", "split")


def _get_affected_nodes(orders: DataFrame) -> DataFrame:
    """Return the nodes each micro-batch updates, with the first and last order time per child."""
    slot = order_time_slot("ordered_at") + (1 << _CHILD_BITS * _LEVELS - 1)
    positions = F.array(
        *(F.shiftright(slot, _CHILD_BITS * level) for level in range(_LEVELS))
    )
    child_index = F.col("place") % (1 << _CHILD_BITS)
    child_indices = range(1 << _CHILD_BITS)
    child_timestamps = [
        F.when(child_index == i, F.unix_micros("ordered_at")) for i in child_indices
    ]
    return (
        orders.select(
            "account_key", "ordered_at", F.posexplode(positions).alias("level", "place")
        )
        .groupBy(
            "account_key", "level", F.shiftright("place", _CHILD_BITS).alias("node")
        )
        .agg(
            F.array_compact(F.array(*map(F.min, child_timestamps))).alias("firsts"),
            F.array_compact(F.array(*map(F.max, child_timestamps))).alias("lasts"),
        )
        .withColumn("latest", F.array_max("lasts"))
    )


def _get_inactivity_cutoffs(
    run: StreamRun, affected_nodes: DataFrame, batch_id: int
) -> tuple[int, int]:
    """Advance the stored inactivity cutoff and return its values before and after the batch.

    An open gap that starts before the cutoff exceeds the inactivity threshold.
    """
    previous_cutoff = int(
        files.read_text(run.spark, run.path(f"_horizon-{(batch_id - 1) % 2}"))
        or _MIN_TIMESTAMP_MICROS
    )
    (max_event_time,) = affected_nodes.agg(F.max("latest")).first()
    cutoff = (
        previous_cutoff
        if max_event_time is None
        else max(previous_cutoff, max_event_time - _SILENCE)
    )
    files.write_text(run.spark, run.path(f"_horizon-{batch_id % 2}"), str(cutoff))
    return previous_cutoff, cutoff


def _build_closed_gap_alerts(nodes: DataFrame) -> DataFrame:
    """Return each node that has gaps, with an array of those that exceed the threshold.

    An empty array retracts the node's earlier alerts.
    """
    gap_ends = F.slice("firsts", 2, F.size("firsts"))
    gaps = F.zip_with("lasts", gap_ends, _gap_struct)
    alerts = F.filter(gaps, lambda gap: gap["until"] > gap["since"] + _SILENCE)
    return nodes.filter(F.size("lasts") > 1).select(
        *_NODE_KEY, "latest", alerts.alias("alerts")
    )


def _build_open_gap_alerts(latest_orders: DataFrame, cutoff: int) -> DataFrame:
    alert = F.array(_gap_struct(F.col("latest"), F.lit(None).cast("long")))
    alerts = F.when(F.col("latest") < cutoff, alert)
    return latest_orders.withColumns(
        {"level": F.lit(_OPEN_GAP_LEVEL), "node": F.lit(0), "alerts": alerts}
    )


def _gap_struct(since: Column, until: Column) -> Column:
    return F.struct(since.alias("since"), until.alias("until"))


def _get_latest_timers(timers: DataFrame) -> DataFrame:
    latest = timers.groupBy("account_key").agg(F.max("latest").alias("latest"))
    return latest.withColumn(
        "day", F.expr(f"(latest - pmod(latest, {_DAY})) div {_DAY}")
    )
