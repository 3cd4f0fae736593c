"""Correct stored rosters in place.

The first run on an output directory creates the roster table; later runs update it. Only the
campaign partitions that may be affected are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.functions.campaigns import in_campaign_range
from branchwise.inputs import Inputs
from branchwise.operators.changes import (
    VERSION_SCHEMA,
    merge_changes,
    drop_tombstones,
    add_version_columns,
)
from branchwise.operators.roster import list_campaign_codes
from branchwise.operators.updates import source_column
from branchwise.rules import NO_SPONSOR_ID, REPORT_RANGE
from branchwise.scratch import new_scratch_path
from branchwise.session import run_concurrently
from branchwise.sources import edits
from branchwise.sources.schemas import (
    ACCOUNT_FIELDS,
    ACCOUNT_VALUE_COLUMNS,
    INPUT_SCHEMAS,
)
from branchwise.sources.tables import PartitionedTable, Table


def update_where(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaign_range: tuple[int, int] = REPORT_RANGE,
    condition: str = f"sponsor_id IN ({NO_SPONSOR_ID}, id)",
    assignments: Sequence[str] = (
        "sponsor_id = NULL",
        "former_sponsor_id = sponsor_id",
    ),
) -> DataFrame:
    """Update the stored raw roster rows that match a campaign range and a SQL condition.

    By default, placeholder and self-referencing sponsors are set to null and saved in
    ``former_sponsor_id``. Each assignment has the form ``column = expression`` and is evaluated
    against the row's pre-update values.
    """
    output_dir = output_dir or new_scratch_path(spark, "cleared-sponsors")
    schema = f"{INPUT_SCHEMAS['accounts']}, former_sponsor_id bigint"
    roster_table = PartitionedTable(spark, f"{output_dir}/cleared_roster", schema)
    roster_table.create_once(lambda: Inputs(spark, data_dir).table("accounts"))

    assignment_pairs = (assignment.split("=", 1) for assignment in assignments)
    updates = {
        column.strip(): F.expr(expression) for column, expression in assignment_pairs
    }
    edits.update_where(
        roster_table, in_campaign_range(campaign_range) & F.expr(condition), updates
    )
    return roster_table.read().select(
        "row_id", *ACCOUNT_KEY_COLUMNS, "sponsor_id", "former_sponsor_id"
    )


def update_from(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: Sequence[str] = tuple(ACCOUNT_KEY_COLUMNS),
    columns: Sequence[str] = ("sponsor_id",),
) -> DataFrame:
    """Copy the official register's sponsors into the matching rows of the stored working roster.

    ``former_sponsor_id`` holds the previous sponsor, and ``matched`` flags rows found in the
    register. For a row already matched, a rerun updates ``former_sponsor_id`` only if the sponsor
    changes again.
    """
    output_dir = output_dir or new_scratch_path(spark, "official-sponsors")
    inputs = Inputs(spark, data_dir)
    official_accounts = inputs.official_accounts()
    audit_columns = {"former_sponsor_id": F.col("sponsor_id")}
    initial_roster = inputs.accounts(*ACCOUNT_VALUE_COLUMNS).withColumns(
        {**audit_columns, "matched": F.lit(False)}
    )
    roster_table = PartitionedTable(
        spark, f"{output_dir}/aligned_roster", initial_roster.schema
    )
    roster_table.create_once(lambda: initial_roster)

    new_sponsor = (
        source_column("sponsor_id") if "sponsor_id" in columns else F.col("sponsor_id")
    )
    is_already_applied = F.col("matched") & new_sponsor.eqNullSafe(F.col("sponsor_id"))
    former_sponsor = F.when(is_already_applied, F.col("former_sponsor_id")).otherwise(
        F.col("sponsor_id")
    )
    extra_updates = {"former_sponsor_id": former_sponsor, "matched": F.lit(True)}
    edits.update_from(roster_table, official_accounts, key, columns, extra_updates)
    return roster_table.read().select(
        *ACCOUNT_KEY_COLUMNS,
        "sponsor_id",
        "former_sponsor_id",
        "matched",
        "account_key",
        "qv",
    )


def account_changes_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed (inserts, updates and deletes) into the stored roster and return it.

    ``action`` is ``kept``, ``updated`` or ``inserted``. Changes without a key are written to
    ``change_quarantine``. The merge is idempotent for both tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "merged-roster")
    inputs = Inputs(spark, data_dir)
    accounts = inputs.accounts(*ACCOUNT_VALUE_COLUMNS)
    changes = inputs.table("account_changes")
    roster_table = PartitionedTable(
        spark, f"{output_dir}/merged_roster", f"{ACCOUNT_FIELDS}, {VERSION_SCHEMA}"
    )
    quarantine_table = Table(spark, f"{output_dir}/change_quarantine", changes.schema)
    affected_campaigns, *_ = run_concurrently(
        spark,
        lambda: list_campaign_codes(changes),
        lambda: roster_table.create_once(lambda: add_version_columns(accounts)),
        lambda: quarantine_table.append_missing(
            changes.filter(~has_key()).distinct(), ["change_id"]
        ),
    )
    roster_table.rewrite(
        lambda existing: merge_changes(existing, changes), affected_campaigns
    )
    return drop_tombstones(roster_table.read()).drop("changed_at")
