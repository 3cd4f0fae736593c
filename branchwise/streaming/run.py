"""Shared infrastructure for streaming jobs: sources, checkpoints and output tables."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from branchwise.inputs import Inputs
from branchwise.scratch import Workspace, new_scratch_path
from branchwise.sources import files
from branchwise.sources.progress import ProgressTracker
from branchwise.sources.schemas import INPUT_SCHEMAS
from branchwise.sources.tables import PartitionedTable
from branchwise.streaming.journal import Journal, Resolver

# Defaults that the session can override: keep state on disk and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_WRITE_BUFFER_SETTING = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
# Each state partition buffers writes off-heap, so use small buffers when there are many partitions.
SMALL_WRITE_BUFFER_MB = 16
# A query copies the session config at startup and must not pick up another query's overrides.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSource:
    """Source and trigger configuration for a streaming job.

    With a ``landing_dir``, the job reads the Parquet files that arrive in ``<landing_dir>/<table>``.
    Without one, the input table is replayed in arrival order over ``replay_batches`` micro-batches.
    The job stops once it has processed all available data, unless ``poll_seconds`` sets a trigger
    interval.
    """

    landing_dir: str | None = None
    files_per_batch: int = 1000
    replay_batches: int = 3
    poll_seconds: int | None = None


@dataclass(frozen=True)
class ResultSpec:
    """A job's result journal at ``<job>/<name>``; ``shown`` is an optional read-time transform."""

    job: str
    name: str
    schema: str
    resolve: Resolver
    by: str | None = "campaign"
    shown: Callable[[DataFrame], DataFrame] | None = None
    order: Sequence[str] = ()

    def journal(self, spark: SparkSession, output_dir: str) -> Journal:
        path = f"{output_dir}/{self.job}/{self.name}"
        return Journal(spark, path, self.schema, self.resolve, self.by, self.order)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        df = self.journal(spark, output_dir).read()
        return self.shown(df) if self.shown else df


class StreamRun:
    """A single run of a streaming job. Reusing the output directory resumes from its checkpoint.

    ``mode`` is the output mode; stream-stream joins require ``append``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        output_dir: str | None,
        feed: StreamSource,
        mode: str = "update",
    ) -> None:
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.output_dir = output_dir or new_scratch_path(spark, "stream")
        self._folder = f"{self.output_dir}/{name}"
        self._feed, self._mode = feed, mode
        self._state_partitions = 0

    def open(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        source_dir, files_per_batch = self._source(table)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def batch_rows(self, table: str) -> int:
        """Estimate the row count of a full micro-batch from the current source files."""
        source_dir, files_per_batch = self._source(table)
        reader = self.spark.read.schema(INPUT_SCHEMAS[table]).option(
            "ignoreMissingFiles", True
        )
        df = reader.parquet(source_dir)
        return (
            df.count() * files_per_batch // max(len(df.inputFiles()), files_per_batch)
        )

    def spread_state(self, min_partitions: int) -> None:
        """Set the minimum number of state partitions. A resumed query keeps its existing count."""
        self._state_partitions = min_partitions

    def consume(
        self, stream: DataFrame, apply_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its id to ``apply_batch``, which must be idempotent."""

        def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
            # Reading the batch back also moves it out of the streaming session, where AQE is off.
            with Workspace(self.spark) as workspace:
                apply_batch(workspace.spool(batch_df), batch_id)

        for name, value in STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, None) or value)
        poll_seconds = self._feed.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(self._mode).foreachBatch(
            materialize_and_apply
        )
        self._start(writer.trigger(**trigger)).awaitTermination()

    def path(self, name: str) -> str:
        """Return a path under the job's directory."""
        return f"{self._folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        by: str = "campaign",
        order: Sequence[str] = (),
    ) -> PartitionedTable:
        """Return a partitioned table in the job's directory."""
        return PartitionedTable(self.spark, self.path(name), schema, by, order)

    def journal(
        self, name: str, schema: str, resolve: Resolver, by: str, order: Sequence[str]
    ) -> Journal:
        """Return a journal for internal state shared across the job's micro-batches."""
        return Journal(self.spark, self.path(name), schema, resolve, by, order)

    def log(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's rows to a log table. A retried batch overwrites its own partition."""
        entries = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        self.table(name, entries.schema, by="batch").replace_held(entries)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with its own partition count, then restore the session config."""
        conf, overrides = self.spark.conf, {}
        with _START_LOCK:
            original_conf = {
                _SHUFFLE_PARTITIONS_SETTING: conf.get(_SHUFFLE_PARTITIONS_SETTING),
                _WRITE_BUFFER_SETTING: conf.get(_WRITE_BUFFER_SETTING, None),
            }
            if self._state_partitions > int(original_conf[_SHUFFLE_PARTITIONS_SETTING]):
                overrides[_SHUFFLE_PARTITIONS_SETTING] = self._state_partitions
                overrides[_WRITE_BUFFER_SETTING] = (
                    original_conf[_WRITE_BUFFER_SETTING] or SMALL_WRITE_BUFFER_MB
                )
            try:
                for name, value in overrides.items():
                    conf.set(name, value)
                return writer.start(checkpointLocation=self.path("progress"))
            finally:
                for name in overrides:
                    if original_conf[name]:
                        conf.set(name, original_conf[name])
                    else:
                        conf.unset(name)

    def _source(self, table: str) -> tuple[str, int]:
        """Return a table's source directory and the number of files per micro-batch."""
        if self._feed.landing_dir:
            return f"{self._feed.landing_dir}/{table}", self._feed.files_per_batch
        return self._replay(table)

    def _replay(self, table: str) -> tuple[str, int]:
        """Stage a table as replay files in arrival order, unless it is already staged."""
        replay_dir = self.path(f"replay/{table}")
        tracker = ProgressTracker(self.spark, self.path("replay/_finished"))
        num_batches = self._feed.replay_batches
        if table not in tracker.finished():
            df = self.inputs.table(table)
            num_files = num_batches * self.spark.sparkContext.defaultParallelism
            arrival_columns = ["received_at"] if "received_at" in df.columns else []
            partitioned = df.select("*", "_metadata.row_index").repartitionByRange(
                num_files, *arrival_columns, "row_index"
            )
            partitioned.select(*df.columns).write.mode("overwrite").parquet(replay_dir)
            # The file source processes files in modification time order.
            for mtime_seconds, name in enumerate(self._data_files(replay_dir), start=1):
                files.set_modification_time(
                    self.spark, f"{replay_dir}/{name}", mtime_seconds * 1000
                )
            tracker.record(table)
        return replay_dir, max(
            math.ceil(len(self._data_files(replay_dir)) / num_batches), 1
        )

    def _data_files(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_entry_names(self.spark, directory)
            if name.endswith(".parquet")
        ]
