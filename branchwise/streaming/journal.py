"""A merge-on-read table for streaming output, where each micro-batch adds a delta."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.operators.roster import first_per_key
from branchwise.sources import files
from branchwise.sources.tables import PartitionedTable, Partitions, Table

# Number of deltas at one level that are compacted into a single delta at the next level.
FANOUT = 8

Resolver = Callable[[DataFrame], DataFrame]


class Journal:
    """A base snapshot plus deltas, which ``resolve`` merges into one row per key on read.

    Compaction is tiered: each level corresponds to a digit of the batch count in base ``FANOUT``,
    and a carry triggers a compaction. A row is therefore rewritten once per level, and readers open
    fewer than ``FANOUT`` directories per level. Each batch writes to an unused directory and then
    commits the batch count, so an interrupted write leaves the table unchanged and a replayed batch
    is a no-op. Files are sorted by ``order`` to enable data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Resolver,
        by: str | None,
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._resolve = resolve
        self._by, self._order = by, order
        self.schema = StructType.fromDDL(schema)

    def start_with(self, rows: Callable[[], DataFrame]) -> None:
        """Write a partitioned journal's base snapshot once. It is never rewritten."""
        self._part("start").create_once(rows)

    def read(
        self, partitions: Partitions | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table or, from within a batch, its state ``before`` that batch."""
        return self._resolved([self.unresolved(partitions, before)])

    def unresolved(
        self, partitions: Partitions | None, before: int | None
    ) -> DataFrame:
        """Return all stored row versions unmerged. Filtering them by key requires no shuffle."""
        dfs = (self._rows(part, partitions) for part in self._parts(before))
        return reduce(DataFrame.unionByName, dfs)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's delta. Must be called for every batch, even an empty one."""
        if self._batches() > batch_id:
            return
        old_deltas = _delta_names(batch_id)
        new_deltas = _delta_names(batch_id + 1)
        (target,) = new_deltas - old_deltas
        delta_df = rows.withColumn("batch", F.lit(batch_id)).to(self.schema)
        merged_df = self._resolved(
            [delta_df, *(self._part(name).read() for name in old_deltas - new_deltas)]
        )
        partition_columns = [self._by] if self._by else []
        output_df = merged_df.hint("rebalance", *partition_columns)
        if self._order:
            output_df = output_df.sortWithinPartitions(*partition_columns, *self._order)
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._part(target).path, "overwrite", partition_columns)
        # Alternate between two commit files so that one stays intact if the job is interrupted.
        files.write_text(
            self._spark, f"{self._path}/_batches-{batch_id % 2}", str(batch_id + 1)
        )

    def _batches(self) -> int:
        counts = (
            files.read_text(self._spark, f"{self._path}/_batches-{index}")
            for index in (0, 1)
        )
        return max(int(count or 0) for count in counts)

    def _parts(self, batch_count: int | None) -> list[Table]:
        deltas = _delta_names(self._batches() if batch_count is None else batch_count)
        return [self._part(name) for name in ("start", *sorted(deltas))]

    def _part(self, name: str) -> Table:
        args = (self._spark, f"{self._path}/{name}", self.schema)
        return (
            PartitionedTable(*args, self._by, self._order) if self._by else Table(*args)
        )

    def _rows(self, part: Table, partitions: Partitions | None) -> DataFrame:
        return part.read(partitions) if self._by else part.read()

    def _resolved(self, dfs: list[DataFrame]) -> DataFrame:
        return self._resolve(reduce(DataFrame.unionByName, dfs)).to(self.schema)


def latest(*key: str) -> Resolver:
    """Return a resolver that keeps the row with the highest ``batch`` for each key."""
    return lambda rows: first_per_key(rows, key, [F.desc("batch")])


def sum_by_key(
    key: Sequence[str], greatest: Sequence[str] = (), least: Sequence[str] = ()
) -> Resolver:
    """Return a resolver that groups by ``key`` and sums the remaining columns.

    Columns in ``greatest`` and ``least`` are aggregated with max and min instead.
    """
    agg_overrides = dict.fromkeys(greatest, F.max) | dict.fromkeys(least, F.min)

    def resolve(rows: DataFrame) -> DataFrame:
        measures = rows.drop(*key).columns
        aggregates = (
            agg_overrides.get(name, F.sum)(name).alias(name) for name in measures
        )
        return rows.groupBy(*key).agg(*aggregates)

    return resolve


def _delta_names(batch_count: int) -> set[str]:
    """Return the active delta directory names after ``batch_count`` batches.

    Each name encodes the delta's size in batches and its index within its level.
    """
    sizes = (FANOUT**level for level in range(batch_count.bit_length()))
    return {
        f"delta-{size}-{index}"
        for size in sizes
        for index in range(batch_count // size % FANOUT)
    }
