"""SparkSession defaults for this library and a helper for running jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from branchwise.operators.joins import MAX_IN_LIST_KEYS

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits partitions skewed by high-fan-out sponsors and hot sales keys. It needs accurate
    # sizes of skewed shuffle blocks, which Spark averages above 2,000 partitions by default.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Broadcasts must fit in memory, where rows are several times larger than in Parquet.
    "spark.sql.sources.fileCompressionFactor": "6",
    # Longer IN lists are pushed down to Parquet only as a min/max range filter.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_KEYS),
    # Prefer shuffled hash join to sort-merge when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tree traversals checkpoint every iteration and repeatedly run the same generated code.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Observed metrics are delivered as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("branchwise").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure, so no writes are left running.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(wrap_thread_target(step)) for step in steps]
    return [future.result() for future in futures]
