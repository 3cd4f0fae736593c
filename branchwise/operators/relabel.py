"""Incremental updates to stored toplines and generations after sponsor links change.

An account's labels depend only on its sponsor chain, so they can change only at or below a changed
link. Those subtrees are found by traversing descendants and are relabelled in isolation. If a
subtree has an unaffected sponsor, that sponsor's stored labels replace traversal of its upline.
This never splits a cycle, because each member is a descendant of all the others.

If a campaign has too many changes for that traversal, all its sponsor chains are recomputed. The
stored rows then pass through one join, and only those whose labels differ are processed further.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.climb import get_sponsors
from branchwise.operators.frontier import traverse_descendants
from branchwise.operators.joins import lookup, adaptive_semi_join, anti_join
from branchwise.operators.roster import current_rows
from branchwise.operators.toplines import Toplines
from branchwise.rules import HOUSE_MAX_ID
from branchwise.scratch import materialize


def corrected_labels(
    roster: DataFrame,
    changed_keys: DataFrame,
    keep_condition: str = "true",
    house_max_id: int = HOUSE_MAX_ID,
    recruits: DataFrame | None = None,
) -> DataFrame:
    """Return corrected rows for accounts whose ``topline_id`` or ``generation`` is stale.

    ``roster`` has the new links, and labels that were correct before the accounts in
    ``changed_keys`` were added, moved or removed. A removed account has no row, or a current row
    for which the SQL predicate ``keep_condition`` is false. For a few changes, the roster is only
    scanned. If it is stored by id, and ``recruits`` has the previous links stored by sponsor, only
    a few pages are read.
    """
    descendants, full_campaigns = traverse_descendants(
        roster, changed_keys, recruits=recruits
    )
    affected = materialize(current_rows(descendants).filter(keep_condition))
    if full_campaigns is None:
        return _relabel_subtrees(roster, affected, keep_condition, house_max_id)
    corrected = _relabel_campaigns(full_campaigns, keep_condition, house_max_id)
    if affected.isEmpty():
        return corrected
    return corrected.unionByName(
        _relabel_subtrees(roster, affected, keep_condition, house_max_id)
    )


def _relabel_subtrees(
    roster: DataFrame, affected: DataFrame, keep_condition: str, house_max_id: int
) -> DataFrame:
    sponsor_keys = affected.select(
        "campaign", F.col("sponsor_id").alias("id")
    ).distinct()
    boundary_sponsors = current_rows(
        adaptive_semi_join(
            roster,
            anti_join(sponsor_keys, affected, ACCOUNT_KEY_COLUMNS),
            ACCOUNT_KEY_COLUMNS,
        )
    ).filter(keep_condition)
    return _find_changed_labels(
        affected,
        Toplines(
            affected, house_max_id, validate=False, above=materialize(boundary_sponsors)
        ),
    )


def _relabel_campaigns(
    roster: DataFrame, keep_condition: str, house_max_id: int
) -> DataFrame:
    """Relabel entire campaigns and return the current rows whose labels changed.

    Superseded rows are labelled too, as it is cheaper to drop them from the few changed rows.
    """
    flagged = roster.withColumn("_remains", F.expr(keep_condition))
    sponsors = get_sponsors(flagged, "_remains").filter("_remains").drop("_remains")
    toplines = Toplines(
        roster, house_max_id, validate=False, sponsors=sponsors, heads_only=True
    )
    corrected = materialize(
        _find_changed_labels(roster.filter(keep_condition), toplines)
    )
    if "row_id" not in roster.columns:
        return corrected
    (min_row_id,) = corrected.agg(F.min("row_id")).first()
    latest_row_ids = (
        roster.filter(F.col("row_id") > min_row_id)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(F.max("row_id").alias("_last"))
    )
    latest_rows = lookup(corrected, latest_row_ids, ACCOUNT_KEY_COLUMNS).filter(
        "_last IS NULL OR _last = row_id"
    )
    return current_rows(latest_rows.drop("_last"))


def _find_changed_labels(accounts: DataFrame, toplines: Toplines) -> DataFrame:
    labels = F.struct("topline_id", "generation")
    relabelled = toplines.labelled(accounts.withColumn("_old", labels))
    return relabelled.filter(labels != F.col("_old")).drop("_old")
