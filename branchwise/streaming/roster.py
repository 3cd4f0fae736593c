"""Maintain the stored roster or its labels from a stream of sign-ups, corrections and removals."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.operators.changes import REMOVAL, winning_changes
from branchwise.operators.joins import adaptive_semi_join
from branchwise.operators.relabel import corrected_labels
from branchwise.operators.roster import list_campaign_codes
from branchwise.operators.toplines import assign_toplines
from branchwise.operators.updates import upsert
from branchwise.scratch import pin_and_measure
from branchwise.session import run_concurrently
from branchwise.sources.schemas import (
    ACCOUNT_FIELDS,
    ACCOUNT_VALUE_COLUMNS,
    LABEL_FIELDS,
    LINK_FIELDS,
)
from branchwise.streaming.journal import latest
from branchwise.streaming.run import StreamSource, ResultSpec, StreamRun

# The last change applied to a row; null for rows from the initial load. A removed account is kept
# as a tombstone so that older changes cannot restore it.
_LAST_CHANGE_FIELDS = "op string, change_id bigint, changed_at timestamp"
_NOT_DELETED = f"NOT op <=> '{REMOVAL}'"

ROSTER = ResultSpec(
    "account_upsert",
    "roster",
    f"{ACCOUNT_FIELDS}, {_LAST_CHANGE_FIELDS}",
    winning_changes,
    shown=lambda df: df.filter(_NOT_DELETED).select(
        *ACCOUNT_KEY_COLUMNS, *ACCOUNT_VALUE_COLUMNS, "change_id"
    ),
)
LABELLED = ResultSpec(
    "topline_relabel",
    "labels",
    f"{LINK_FIELDS}, {LABEL_FIELDS}, {_LAST_CHANGE_FIELDS}, batch bigint",
    # Sort by id first so that most comparisons are decided by the first column.
    latest("id", "campaign"),
    shown=lambda df: df.filter(_NOT_DELETED).select(
        *ACCOUNT_KEY_COLUMNS, "sponsor_id", "topline_id", "generation"
    ),
    order=("id",),
)


def stream_account_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Apply the change feed to the stored roster and return it with each row's latest change id.

    A late-arriving change never overwrites a newer one or restores a removed account.
    """
    run = StreamRun(spark, data_dir, ROSTER.job, output_dir, feed)
    roster = ROSTER.journal(spark, run.output_dir)
    roster.start_with(lambda: run.inputs.accounts(*ACCOUNT_VALUE_COLUMNS))
    _consume_changes(run, roster.add)
    return ROSTER.read(spark, run.output_dir)


def stream_topline_relabel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Apply the change feed to the stored sponsor links and update their labels incrementally.

    A micro-batch relabels only the accounts with changed links and their descendants, and writes
    only changed rows. Links and labels share a table, so they stay consistent between micro-batches.
    That table is sorted by id and its link index by sponsor, so a small batch reads only the pages
    that contain affected accounts.
    """
    run = StreamRun(spark, data_dir, LABELLED.job, output_dir, feed)
    labels = LABELLED.journal(spark, run.output_dir)
    labels.start_with(lambda: assign_toplines(run.inputs.roster("sponsor_id")))
    sponsor_index = run.journal(
        "recruits",
        f"{LINK_FIELDS}, batch bigint",
        latest(*ACCOUNT_KEY_COLUMNS),
        by="campaign",
        order=["sponsor_id"],
    )
    sponsor_index.start_with(
        lambda: labels.unresolved(None, before=None).select(
            *ACCOUNT_KEY_COLUMNS, "sponsor_id"
        )
    )

    def build_label_updates(
        accepted: DataFrame, relinked_campaigns: list[int], batch_id: int
    ) -> DataFrame:
        delta = accepted.withColumn("batch", F.lit(batch_id)).to(labels.schema)
        if not relinked_campaigns:
            return delta
        versions = labels.unresolved(relinked_campaigns, before=batch_id).unionByName(
            delta
        )
        roster = versions.withColumn("row_id", F.coalesce("batch", F.lit(-1)))
        recruits = sponsor_index.unresolved(relinked_campaigns, before=batch_id)
        corrected = corrected_labels(
            roster, accepted.filter("relinks"), _NOT_DELETED, recruits=recruits
        )
        return upsert(delta, corrected, ACCOUNT_KEY_COLUMNS)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        stored = labels.unresolved(list_campaign_codes(changes), before=batch_id)
        accepted, relinked_campaigns = pin_and_measure(
            _filter_newer_changes(
                changes,
                LABELLED.resolve(
                    adaptive_semi_join(stored, changes, ACCOUNT_KEY_COLUMNS)
                ),
            ),
            F.collect_set(F.when(F.col("relinks"), F.col("campaign"))),
        )
        run_concurrently(
            spark,
            lambda: labels.add(
                build_label_updates(accepted, relinked_campaigns, batch_id), batch_id
            ),
            lambda: sponsor_index.add(accepted.filter("relinks"), batch_id),
        )

    _consume_changes(run, process_batch)
    return LABELLED.read(spark, run.output_dir)


def _filter_newer_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return changes newer than their stored row, with its labels and a ``relinks`` flag."""
    is_newer = F.struct("changed_at", "change_id") > F.struct(
        "old.changed_at", "old.change_id"
    )
    is_same_link = F.col("sponsor_id").eqNullSafe(F.col("old.sponsor_id")) & F.expr(
        _NOT_DELETED
    )
    old_row = F.struct("*", F.expr(_NOT_DELETED).alias("remains")).alias("old")
    return (
        winning_changes(changes)
        .join(stored.select(*ACCOUNT_KEY_COLUMNS, old_row), ACCOUNT_KEY_COLUMNS, "left")
        .filter(F.col("old.change_id").isNull() | is_newer)
        .withColumn("relinks", ~(is_same_link & F.col("old.remains")).eqNullSafe(True))
        .select(*changes.columns, "old.topline_id", "old.generation", "relinks")
    )


def _consume_changes(
    run: StreamRun, apply_changes: Callable[[DataFrame, int], None]
) -> None:
    """Apply each micro-batch's keyed changes; deduplicate and quarantine those without a key."""

    def route_changes(changes: DataFrame, batch_id: int) -> None:
        run_concurrently(
            run.spark,
            lambda: run.log("change_quarantine", changes.filter(~has_key()), batch_id),
            lambda: apply_changes(changes.filter(has_key()), batch_id),
        )

    feed = run.open("account_changes")
    keyless_changes = feed.filter(~has_key()).dropDuplicates(["change_id"])
    run.consume(feed.filter(has_key()).unionByName(keyless_changes), route_changes)
