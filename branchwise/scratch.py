"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from branchwise.errors import SetupError
from branchwise.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SetupError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="branchwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return files.qualified(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table that is deleted on application exit.

    Unlike a checkpoint, the result supports column pruning and gives the planner its actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.parquet(path)
    files.delete_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager for one operator's temporary tables, which are deleted on exit.

    Within the block, each step's shuffle files are deleted as soon as its table is written, rather
    than at a later garbage collection. Peak shuffle disk usage is then that of the largest step,
    not the sum of all steps.
    """

    # Blocks may overlap, so they are reference-counted per session: the first to enter enables
    # shuffle cleanup, and the last to exit restores the original setting.
    _lock = threading.Lock()
    _open: Counter[SparkSession] = Counter()
    _cleanup_before: dict[SparkSession, str] = {}

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> "Workspace":
        with self._lock:
            if not self._open[self._spark]:
                self._cleanup_before[self._spark] = self._spark.conf.get(
                    SHUFFLE_CLEANUP_SETTING
                )
                self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            self._open[self._spark] += 1
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._lock:
            self._open[self._spark] -= 1
            if not self._open[self._spark]:
                del self._open[self._spark]
                self._spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, self._cleanup_before.pop(self._spark)
                )
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def spool(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Like :func:`spool`, but the result must not be read after the ``with`` block exits.

        If ``by`` is given, the table is partitioned by that column to allow partition pruning.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=by)
        return self._spark.read.schema(rows.schema).parquet(path)


def pin_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute the aggregate ``measure`` in the same Spark job."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, measure.alias("measure")))
    return checkpointed_df, observation.get["measure"]
