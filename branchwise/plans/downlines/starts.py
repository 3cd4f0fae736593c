"""Resolve the start accounts for downline reports and report any that are in a sponsor cycle."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.errors import SponsorCycleError
from branchwise.inputs import Inputs
from branchwise.operators.frontier import prune_to_descendants
from branchwise.scratch import new_scratch_path, spool
from branchwise.sources.tables import Table


def get_requested_starts(inputs: Inputs) -> DataFrame:
    """Return the start account id of each report request."""
    return inputs.table("report_requests").select(F.col("start_id").alias("id"))


def resolve_roster_and_starts(
    inputs: Inputs,
    roster: DataFrame,
    start_ids: Sequence[int] | None,
    max_level: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the roster and start accounts for a downline report.

    If ``start_ids`` is set, prune the roster to their downlines. Otherwise, return the full roster
    and the start accounts of all report requests.
    """
    if start_ids is None:
        return roster, get_requested_starts(inputs)
    ids = F.lit(list(start_ids)).cast("array<bigint>")
    starts = inputs.spark.range(1).select(F.explode(ids).alias("id"))
    return spool(prune_to_descendants(roster, starts, max_level)), starts


def report_cyclic_starts(
    cyclic_starts: DataFrame, output_dir: str | None, strict: bool
) -> None:
    """Write the ``cyclic_starts`` table. If it has rows, log a warning or raise in ``strict`` mode."""
    spark = cyclic_starts.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "downlines")
    output_table = Table(spark, f"{output_dir}/cyclic_starts", cyclic_starts.schema)
    output_table.replace(cyclic_starts)
    if start := output_table.read().first():
        message = f"start {start.root_id} is on a cycle in {start.campaign}; see {output_table.path}"
        if strict:
            raise SponsorCycleError(message)
        logging.getLogger(__name__).warning(message)
