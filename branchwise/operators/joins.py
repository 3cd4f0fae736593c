"""Joins for skewed data, where a hot key, such as a sponsor with many recruits, may dominate.

Adaptive query execution (AQE) measures both sides of a join. It broadcasts a small side; otherwise
it splits each skewed partition across tasks and replicates the other side's matching partition.
It can split only if both sides come directly from a shuffle and no later step relies on their
partitioning, which fails as soon as an adjacent step groups by the join key. These joins
therefore shuffle on a 64-bit hash of the key, which no other step uses. A single numeric key also
enables radix sort, which makes them about a third faster than a join on the key columns.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.scratch import pin_and_measure

# Maximum key count to broadcast: about 60 MB as a hash table, for keys of a few numeric columns.
MAX_BROADCAST_KEYS = 1_000_000
# Up to this many keys are also listed in an IN filter, which is pushed down to the scan.
MAX_IN_LIST_KEYS = 256


def null_safe_join_condition(
    left_key: Sequence[str], right_key: Sequence[str], label: str
) -> Column:
    """Build a null-safe equality condition for two join keys given as SQL expressions.

    Joins with different labels never share a shuffle, even if they run consecutively on one key.
    """
    seed = zlib.crc32(label.encode())
    hash_condition = " = ".join(
        f"xxhash64({seed}, {', '.join(key)})" for key in (left_key, right_key)
    )
    comparisons = ", ".join(
        f"{left} <=> {right}" for left, right in zip(left_key, right_key, strict=True)
    )
    # least() over booleans acts as AND, but the planner does not extract shuffle keys from it.
    return F.expr(f"{hash_condition} AND least(true, {comparisons})")


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table with few rows per key. Null keys never match."""
    return _join(df, lookup_df, join_key, how, nulls_match=False)


def join_on_sponsor(df: DataFrame, sponsors: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to its sponsor's row in ``sponsors``, within the same campaign."""
    by_sponsor = sponsors.withColumnRenamed("id", "sponsor_id")
    return lookup(df, by_sponsor, ["campaign", "sponsor_id"], how)


def semi_join(df: DataFrame, other: DataFrame, join_key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using null-safe equality."""
    return _join(df, other.select(*join_key).distinct(), join_key, "left_semi")


def adaptive_semi_join(
    df: DataFrame, other: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Return the rows whose non-null key occurs in ``other``, broadcasting a small key set.

    AQE would detect that the key set is small only after shuffling ``df`` as well.
    """
    return filter_by_keys(
        df, *pin_and_measure(other.select(*join_key).distinct(), F.count("*"))
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows that match one of ``key_count`` distinct ``keys``.

    For a small key set, predicate pushdown skips non-matching pages in Parquet files sorted by key.
    """
    if key_count <= MAX_IN_LIST_KEYS:
        key_rows = keys.dropna().collect()
        for name in keys.columns:
            df = df.filter(F.col(name).isin({row[name] for row in key_rows}))
    lookup_keys = F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys
    return lookup(df, lookup_keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, join_key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not among the unique keys of ``other`` (null-safe)."""
    return _join(df, other.select(*join_key), join_key, "left_anti")


def _join(
    df: DataFrame,
    other: DataFrame,
    join_key: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    # The hash depends on the data type, so cast the right side's key to the left side's types.
    schema = df.schema
    renamed_keys = {
        f"_key_{name}": F.col(name).try_cast(schema[name].dataType) for name in join_key
    }
    left_key, right_key = (
        [f"`{name}`" for name in names] for names in (join_key, renamed_keys)
    )
    right = other.withColumns(renamed_keys).drop(*join_key)
    if not nulls_match:
        right = right.filter(" AND ".join(f"{name} IS NOT NULL" for name in right_key))
    return df.join(
        right,
        null_safe_join_condition(left_key, right_key, " ".join(other.columns)),
        how,
    ).drop(*renamed_keys)
