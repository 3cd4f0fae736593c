"""SQL's ``UPDATE`` and ``MERGE`` as DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.joins import lookup, anti_join


def set_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match ``condition``. All assignments read the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def set_from(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    extra_assignments: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Copy ``columns``, nulls included, from the source row with the same key, if there is one.

    ``extra_assignments`` also apply to the matched rows and may use :func:`source_column`. The
    row count never changes: matching a duplicate source key fails the job.
    """
    source_values = source.groupBy(*key).agg(
        F.count("*").alias("_matches"),
        *(F.first(name).alias(f"_new_{name}") for name in columns),
    )
    duplicate_key_error = F.raise_error(
        F.concat_ws(" ", F.lit("the source repeats the key"), *key)
    )
    is_matched = F.when(F.col("_matches") > 1, duplicate_key_error).otherwise(
        F.col("_matches") == 1
    )
    assignments = {name: source_column(name) for name in columns}
    # Account keys are never skewed, so a join on them can reuse the shuffle that grouped the source.
    has_account_key = set(ACCOUNT_KEY_COLUMNS) <= set(key)
    joined = (
        target.join(source_values, list(key), "left")
        if has_account_key
        else lookup(target, source_values, key)
    )
    return set_where(
        joined, is_matched, {**assignments, **(extra_assignments or {})}
    ).select(*target.columns)


def source_column(column: str) -> Column:
    """Return the source value of a column that :func:`set_from` copies."""
    return F.col(f"_new_{column}")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all ``source`` rows plus the ``target`` rows whose key is not in ``source``."""
    return anti_join(target, source, key).unionByName(source)
