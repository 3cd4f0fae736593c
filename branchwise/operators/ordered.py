"""Sorting, ranks and running totals within groups that may be too large for one task.

A plain window function sends a whole group to one task. Here the rows are range-partitioned by
``(key, order)`` into blocks of similar size. Each block is processed independently, then combined
with the aggregates of the preceding blocks in the same group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from branchwise.functions.amounts import zero_if_null
from branchwise.scratch import materialize

Order = Sequence[Column | str]
# An aggregate function that can merge its own partial results, and its input column.
_AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def global_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort all rows, breaking ties by input partition id so skewed values can span partitions."""
    return df.orderBy(*order, F.spark_partition_id())


def with_rank(
    df: DataFrame, key: Sequence[str], order: Order, output_column: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group that sort strictly before it."""
    blocks = _with_preceding_block_aggregates(
        df, key, order, {"rows": (F.sum, F.lit(1))}
    )
    rank = F.rank().over(_block_window(key, order)) + zero_if_null("_earlier.rows")
    return blocks.select(*df.columns, rank.alias(output_column))


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Order,
    sums: Mapping[str, str],
    minimums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and minimums up to and including each row and its ties.

    ``sums`` and ``minimums`` map output column names to input column names.
    """
    agg_specs = {name: (F.sum, source) for name, source in sums.items()}
    agg_specs |= {name: (F.min, source) for name, source in (minimums or {}).items()}

    def build_running_aggregate(name: str) -> Column:
        agg_func, source = agg_specs[name]
        in_block = agg_func(source).over(_block_window(key, order))
        preceding = F.col("_earlier")[name]
        return (
            zero_if_null(in_block) + zero_if_null(preceding)
            if name in sums
            else F.least(in_block, preceding)
        )

    blocks = _with_preceding_block_aggregates(df, key, order, agg_specs)
    return blocks.select(
        *df.columns, *(build_running_aggregate(name).alias(name) for name in agg_specs)
    )


def _block_window(key: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy("_block", *key).orderBy(*order)


def _with_preceding_block_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Order,
    agg_specs: Mapping[str, _AggregateSpec],
) -> DataFrame:
    """Add ``_block`` and ``_earlier``, a struct of aggregates over the group's preceding blocks."""
    # Range boundaries are sampled, so materialize them before anything depends on the block ids.
    blocks = materialize(
        df.repartitionByRange(*key, *order).withColumn("_block", F.spark_partition_id())
    )
    block_aggs = blocks.groupBy("_block", *key).agg(
        *(
            agg_func(source).alias(name)
            for name, (agg_func, source) in agg_specs.items()
        )
    )
    group_window = Window.partitionBy(*key).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = (
        spec[0](name).over(preceding_window).alias(name)
        for name, spec in agg_specs.items()
    )
    join_key = F.struct("_block", *key)
    numbered_blocks = block_aggs.select(
        join_key.alias("_part"),
        F.row_number().over(group_window).alias("_part_number"),
        F.struct(*preceding_aggs).alias("_earlier"),
    )
    # Only a block's first group can start in an earlier block, so at most one row per block remains.
    carryover = numbered_blocks.filter(F.col("_part_number") > 1)
    return blocks.join(F.broadcast(carryover), join_key == F.col("_part"), "left")
