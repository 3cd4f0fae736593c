"""A skew join that is partitioned by output size.

Adaptive query execution only sees a join's input size in bytes. A thousand requests for the same
downline of a million accounts are a small input, but produce a billion rows in a single task. This
module models the output of a skewed key as a grid of left rows by matching right rows, and splits
it into equal-sized tiles (Okcan and Riedewald, 2011). Each input row is salted to assign it to one
row or column of tiles, then replicated to every tile in that row or column.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.joins import lookup
from branchwise.scratch import pin_and_measure, spool

# Up to this many matches per key, input size is a reasonable proxy for output size.
MAX_PLAIN_MATCHES = 32
# Target output rows per tile, and approximately per task.
TILE_ROWS = 2_000_000
MAX_TASKS = 100_000


def skew_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key. Null keys never match."""
    key_counts = (
        table.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("_matches"))
    )
    skewed_keys, num_skewed_keys = pin_and_measure(
        key_counts.filter(F.col("_matches") > MAX_PLAIN_MATCHES), F.count("*")
    )
    if not num_skewed_keys:
        return lookup(rows, table, key, "inner")

    # Salt by row ID so duplicates also spread out. Materialize it to keep it stable across retries.
    salt = F.xxhash64(F.monotonically_increasing_id())
    left = spool(rows.withColumn("_draw", salt))
    right = spool(
        lookup(table, skewed_keys, key, "left_semi").withColumn("_draw", salt)
    )
    sizes = lookup(
        skewed_keys, left.groupBy(*key).agg(F.count("*").alias("_rows")), key, "inner"
    )
    grids, num_tiles = pin_and_measure(
        sizes.select(*key, *_tile_grid_columns()), F.sum("_tiles")
    )
    num_partitions = min(math.ceil(num_tiles or 1), MAX_TASKS)
    tile_key = [*key, "_down", "_across"]

    def partition_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(df, grids.drop("_tiles"), key, "inner")
            .withColumn(salt_col, F.pmod("_draw", salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .drop("_draw")
            .repartition(num_partitions, *tile_key)
        )

    skewed_df = partition_by_tile(left, "_down", "_across").join(
        partition_by_tile(right, "_across", "_down"), tile_key
    )
    non_skewed_df = lookup(
        left.drop("_draw"), lookup(table, skewed_keys, key, "left_anti"), key, "inner"
    )
    return non_skewed_df.unionByName(skewed_df.drop("_down", "_across"))


def _tile_grid_columns() -> list[Column]:
    """Return each key's tile count and grid dimensions. Square tiles minimize replication."""
    num_tiles = F.col("_rows") / TILE_ROWS * F.col("_matches")
    grid_width = F.ceil(F.least(F.col("_matches") / math.sqrt(TILE_ROWS), num_tiles))
    return [
        num_tiles.alias("_tiles"),
        F.ceil(num_tiles / grid_width).alias("_down"),
        grid_width.alias("_across"),
    ]
