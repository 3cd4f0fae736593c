"""Backfill historical labels in batches, so an interrupted run loses at most one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.roster import list_campaign_codes
from branchwise.operators.toplines import assign_toplines
from branchwise.scratch import new_scratch_path
from branchwise.sources.progress import ProgressTracker
from branchwise.sources.schemas import LABEL_FIELDS
from branchwise.sources.tables import PartitionedTable

BACKFILL_SCHEMA = (
    f"campaign bigint, id bigint, {LABEL_FIELDS}, step_number int, run_number int"
)


def topline_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_campaign: int | None = None,
    campaigns_per_step: int = 10,
) -> DataFrame:
    """Write topline labels for all pending campaigns and return the full table.

    ``step_number`` identifies the batch that wrote a row, starting from 1 in each run.
    """
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    campaign_filter = (
        None if last_campaign is None else F.col("campaign") <= last_campaign
    )
    labels_table = PartitionedTable(
        spark, f"{output_dir}/backfilled_labels", BACKFILL_SCHEMA
    )
    backfill(
        Inputs(spark, data_dir).roster("sponsor_id", where=campaign_filter),
        labels_table,
        campaigns_per_step,
    )
    return labels_table.read().drop("run_number")


def backfill(
    roster: DataFrame, labels_table: PartitionedTable, campaigns_per_step: int
) -> None:
    """Label the roster's pending campaigns in ascending order, adding step and run numbers.

    A campaign is marked complete only after its rows are written. Partial output from an
    interrupted run is overwritten. If no campaigns are pending, nothing is written.
    """
    campaign_tracker = ProgressTracker(
        labels_table.spark, f"{labels_table.path}/_finished"
    )
    finished = campaign_tracker.finished()
    pending = [
        code for code in list_campaign_codes(roster) if str(code) not in finished
    ]
    if not pending:
        return
    run_tracker = ProgressTracker(labels_table.spark, f"{labels_table.path}/_runs")
    run_number = max(map(int, run_tracker.finished()), default=0) + 1
    run_tracker.record(str(run_number))

    for step_number, offset in enumerate(
        range(0, len(pending), campaigns_per_step), start=1
    ):
        batch = pending[offset : offset + campaigns_per_step]
        audit_columns = {
            "step_number": F.lit(step_number),
            "run_number": F.lit(run_number),
        }
        labelled = assign_toplines(roster.filter(in_campaigns(batch))).withColumns(
            audit_columns
        )
        labels_table.replace(labelled.select(*labels_table.schema.names), batch)
        for code in batch:
            campaign_tracker.record(str(code))
