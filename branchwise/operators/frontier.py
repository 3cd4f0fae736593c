"""Breadth-first search for a few accounts' descendants or ancestors, without a roster shuffle.

The *frontier* is the set of accounts first visited in the last step. It is counted and broadcast,
and one narrow scan of its campaigns finds its recruits or sponsors. This repeats until the frontier
is empty, so shuffle and storage scale with the result rather than the roster. For a small frontier
the data read does too, provided the files are sorted by the lookup column.
"""

from functools import cache
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.functions.campaigns import in_campaigns
from branchwise.operators.joins import (
    MAX_BROADCAST_KEYS,
    adaptive_semi_join,
    filter_by_keys,
)
from branchwise.scratch import pin_and_measure

# After this many scans of a campaign, it is cheaper to traverse all of it by pointer jumping.
MAX_SCANS = 64
# The same holds once the visited accounts exceed both this count and this fraction of the roster.
BULK_ACCOUNTS = 1000
BULK_SHARE = 0.005


class TraversalResult(NamedTuple):
    """Rows ``found`` by completed searches, plus any campaigns returned unpruned in ``whole``."""

    found: DataFrame
    whole: DataFrame | None = None

    def rows(self) -> DataFrame:
        return self.found if self.whole is None else self.found.unionByName(self.whole)


def prune_to_descendants(
    roster: DataFrame,
    starts: DataFrame,
    max_level: int | None = None,
    recruits: DataFrame | None = None,
) -> DataFrame:
    """Return a subset of the roster containing all rows of the starts and their descendants.

    ``starts`` has an ``id`` and, optionally, a ``campaign`` that restricts it to one campaign; such
    a start need not have a row itself. Superseded edges are followed too, so the result may include
    a few extra accounts. If the search exceeds the broadcast limit or ``MAX_SCANS``, or visits much
    of the roster, campaigns with a non-empty frontier are returned unpruned.

    ``recruits`` is a copy of the edges, stored by sponsor, to search instead of the roster. It may
    lack the edges of the starts themselves, and may contain stale ones.
    """
    return traverse_descendants(roster, starts, max_level, recruits).rows()


def traverse_descendants(
    roster: DataFrame,
    starts: DataFrame,
    max_level: int | None = None,
    recruits: DataFrame | None = None,
) -> TraversalResult:
    """Like :func:`prune_to_descendants`, but return unpruned campaigns separately to the caller."""
    if "campaign" not in starts.columns:
        starts = adaptive_semi_join(roster, starts, ["id"])
    edge_source = roster if recruits is None else recruits
    steps = edge_source.selectExpr("campaign", "sponsor_id AS id", "id AS next_id")
    return _traverse_frontier(roster, starts, steps, max_level)


def prune_to_ancestors(roster: DataFrame, starts: DataFrame) -> DataFrame:
    """Return a subset of the roster containing all rows of the starts and their ancestors.

    As in :func:`prune_to_descendants`, it may include extra accounts. A sponsor is missing from the
    result only if it has no row in the roster.
    """
    steps = roster.selectExpr(*ACCOUNT_KEY_COLUMNS, "sponsor_id AS next_id")
    return _traverse_frontier(roster, starts, steps, None).rows()


def _traverse_frontier(
    roster: DataFrame, starts: DataFrame, steps: DataFrame, max_level: int | None
) -> TraversalResult:
    """Return the rows reachable from ``starts`` via ``steps``, edges from ``id`` to ``next_id``."""
    get_roster_count = cache(roster.count)
    roster = roster.filter(has_key())
    candidates = _to_frontier(starts)
    metrics = F.struct(
        F.count("*"),
        F.count_if("is_new"),
        F.collect_set(F.expr("if(is_new, campaign, null)")),
    )
    for level in count(1):
        visited, (visited_count, frontier_size, active_campaigns) = pin_and_measure(
            candidates.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
                F.bool_and("is_new").alias("is_new")
            ),
            metrics,
        )
        if not frontier_size or (max_level is not None and level >= max_level):
            return TraversalResult(
                filter_by_keys(
                    roster, visited.select(*ACCOUNT_KEY_COLUMNS), visited_count
                )
            )
        is_active = in_campaigns(active_campaigns)
        is_bulk = (
            visited_count > BULK_ACCOUNTS
            and visited_count > BULK_SHARE * get_roster_count()
        )
        if is_bulk or frontier_size > MAX_BROADCAST_KEYS or level > MAX_SCANS:
            completed = filter_by_keys(
                roster.filter(~is_active),
                visited.select(*ACCOUNT_KEY_COLUMNS),
                visited_count,
            )
            return TraversalResult(completed, roster.filter(is_active))
        frontier_edges = filter_by_keys(
            steps.filter(is_active),
            visited.filter("is_new").select(*ACCOUNT_KEY_COLUMNS),
            frontier_size,
        )
        next_frontier = _to_frontier(
            frontier_edges.selectExpr("campaign", "next_id AS id")
        )
        candidates = visited.withColumn("is_new", F.lit(False)).unionByName(
            next_frontier
        )


def _to_frontier(accounts: DataFrame) -> DataFrame:
    return accounts.filter(has_key()).select(
        *ACCOUNT_KEY_COLUMNS, F.lit(True).alias("is_new")
    )
