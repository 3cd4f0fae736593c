"""Collect input, shuffle and output task metrics for a block of code from its Spark event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

_LABEL = "tests.meter"


@dataclass
class Work:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    most_rows_of_a_task: int = 0

    def add(self, metrics):
        self.rows_read += metrics["Input Metrics"]["Records Read"]
        self.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.bytes_shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.rows_written += metrics["Output Metrics"]["Records Written"]
        self.most_rows_of_a_task = max(
            self.most_rows_of_a_task,
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
        )


@contextmanager
def metered(spark):
    """Yield the block's task metrics, populated on exit. Includes streams and threads it starts."""
    with metered_by_label(spark) as metrics_by_label, labelled(spark, "block"):
        yield metrics_by_label["block"]


@contextmanager
def labelled(spark, label):
    spark.sparkContext.setLocalProperty(_LABEL, label)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_LABEL, None)


@contextmanager
def metered_by_label(spark, only_batches=False):
    """Collect task metrics per nested :func:`labelled` block, optionally for micro-batches only."""
    metrics_by_label = defaultdict(Work)
    stage_labels = {}
    with TemporaryDirectory() as folder:
        with _event_log(spark.sparkContext, Path(folder)):
            yield metrics_by_label
        (log_path,) = Path(folder).glob("[!.]*")
        for event in map(json.loads, log_path.read_bytes().splitlines()):
            properties = event.get("Properties", {})
            if _LABEL in properties and (
                not only_batches or "streaming.sql.batchId" in properties
            ):
                stage_labels |= dict.fromkeys(
                    event.get("Stage IDs", []), properties[_LABEL]
                )
            if "Task Metrics" in event and event["Stage ID"] in stage_labels:
                metrics_by_label[stage_labels[event["Stage ID"]]].add(
                    event["Task Metrics"]
                )


@contextmanager
def _event_log(context, folder):
    excluded_events = [
        *(
            f"SparkListener{name}"
            for name in ("TaskStart", "StageSubmitted", "StageCompleted")
        ),
        "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    ]
    jvm = context._jvm
    scala_context = context._jsc.sc()
    conf = scala_context.getConf().set(
        "spark.eventLog.excludedPatterns", ",".join(excluded_events)
    )
    for option in ("compress", "rolling.enabled", "includeTaskMetricsAccumulators"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "meter", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    scala_context.addSparkListener(listener)
    try:
        yield
        scala_context.listenerBus().waitUntilEmpty(60_000)
    finally:
        scala_context.removeSparkListener(listener)
        listener.stop()
