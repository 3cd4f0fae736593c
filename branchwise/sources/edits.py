"""Persistent table updates that rewrite only the partitions they can affect."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from branchwise.errors import SchemaError
from branchwise.operators.updates import set_from, set_where
from branchwise.sources.tables import PartitionedTable


def update_where(
    table: PartitionedTable, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Apply :func:`~branchwise.operators.updates.set_where` to a stored table."""
    _prepare_for_update(table, assignments)
    affected_partitions = table.partitions_of(table.read().filter(condition))
    table.rewrite(lambda df: set_where(df, condition, assignments), affected_partitions)


def update_from(
    table: PartitionedTable,
    source: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    assignments: Mapping[str, Column] | None = None,
) -> None:
    """Apply :func:`~branchwise.operators.updates.set_from` to a stored table."""
    _prepare_for_update(table, [*columns, *(assignments or {})])
    affected_partitions = table.partitions()
    if table.by in key:
        affected_partitions &= table.partitions_of(source)
    table.rewrite(
        lambda df: set_from(df, source, key, columns, assignments), affected_partitions
    )


def _prepare_for_update(
    table: PartitionedTable, updated_columns: Collection[str]
) -> None:
    if table.by in map(str.lower, updated_columns):
        raise SchemaError(
            f"{table.path} is partitioned by {table.by}, which cannot be updated"
        )
    table.recover()
