"""Downlines: a start account (level 1), the accounts it sponsors (level 2), and so on.

A downline stays within one campaign and never revisits its start. An account below several starts
is a member of each of their downlines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.campaigns import in_campaigns
from branchwise.operators.chains import list_fold, path_from
from branchwise.operators.climb import climb, get_sponsors
from branchwise.operators.fanout import skew_join
from branchwise.operators.joins import join_on_sponsor, lookup
from branchwise.operators.marks import ancestor_marks, marks_fold, self_mark_array
from branchwise.operators.ordered import with_rank
from branchwise.operators.roster import (
    list_campaign_codes,
    current_rows,
    require_unique_keys,
)
from branchwise.scratch import materialize
from branchwise.session import run_concurrently

ANY_LEVEL = 2**31 - 1


class Downlines:
    """Compute the downlines of many start accounts at once.

    ``starts`` has an ``id`` and, optionally, a ``campaign`` that restricts it to one campaign. The
    starts are tracked as marks on the sponsors' chains, so the roster is joined once at any depth.
    ``parent_columns`` and ``root_columns`` are copied to a member from its sponsor and its start.
    A ``path`` lists the values of ``path_column``. If ``validate`` is true, null or duplicate keys
    are rejected in a roster without ``row_id``.
    """

    def __init__(
        self,
        roster: DataFrame,
        starts: DataFrame,
        max_level: int | None = None,
        parent_columns: Sequence[str] = (),
        root_columns: Sequence[str] = (),
        paths: bool = True,
        validate: bool = True,
        path_column: str = "id",
    ) -> None:
        if validate:
            require_unique_keys(roster)
        self._max_level = ANY_LEVEL if max_level is None else max_level
        self._parent_columns = parent_columns
        self._root_columns = root_columns
        self._paths = paths
        self._path_column = path_column
        self._carried = list(dict.fromkeys(["sponsor_id", *root_columns]))

        self._sponsors, self._starts = run_concurrently(
            roster.sparkSession,
            lambda: self._sponsors_below(roster, starts, max_level),
            lambda: _build_start_flags(_expand_to_all_campaigns(starts, roster)),
        )
        # Flag the rows while they are still partitioned by key to avoid an extra shuffle.
        self.accounts = self._flag_starts(current_rows(roster))

    def members(self, accounts: DataFrame | None = None) -> DataFrame:
        """Return one row per start and member, with ``root_id``, ``level`` and top-down ``path``.

        The copied columns are named ``parent_<column>``, null at level 1, and ``root_<column>``.
        ``accounts`` may be ``self.accounts`` filtered or joined to other data: only its rows are
        returned, but the traversal still passes through the excluded accounts.
        """
        accounts = self.accounts if accounts is None else accounts
        distance = F.col("start.distance")
        start_marks = F.concat(
            self_mark_array(F.col("is_start"), self._carried), ancestor_marks("starts")
        )
        parent_names = [f"parent_{name}" for name in self._parent_columns]
        return (
            join_on_sponsor(self._flag_starts(accounts), self._sponsors)
            .withColumn("start", F.explode(start_marks))
            .filter(distance < self._max_level)
            .select(
                *(name for name in accounts.columns if name != "is_start"),
                F.col("start.id").alias("root_id"),
                (distance + 1).alias("level"),
                *(
                    [path_from(distance, self._path_column).alias("path")]
                    if self._paths
                    else []
                ),
                *(
                    F.when(distance > 0, F.col(name)).alias(name)
                    for name in parent_names
                ),
                *(
                    F.col("start")[name].alias(f"root_{name}")
                    for name in self._root_columns
                ),
            )
        )

    def cyclic_starts(self) -> DataFrame:
        """Return ``campaign``, ``root_id`` and ``cycle_length`` of starts that lie on a cycle.

        Only cycles within the depth limit are reported.
        """
        return (
            self._sponsors.select(
                *ACCOUNT_KEY_COLUMNS, F.explode("starts").alias("start")
            )
            .filter(F.col("start.sponsor_id") == F.col("id"))
            .filter(F.col("start.distance") < self._max_level)
            .select(
                "campaign",
                F.col("start.id").alias("root_id"),
                F.col("start.distance").alias("cycle_length"),
            )
        )

    def _flag_starts(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "is_start" in df.columns
            else df.join(self._starts, ACCOUNT_KEY_COLUMNS, "left")
        )

    def _sponsors_below(
        self, roster: DataFrame, starts: DataFrame, max_level: int | None
    ) -> DataFrame:
        """Return the sponsors with a start on their chain, and the columns their recruits inherit."""
        inherited_columns = (
            *self._parent_columns,
            *self._root_columns,
            self._path_column,
        )
        sponsors = get_sponsors(
            roster,
            *(name for name in inherited_columns if name not in ACCOUNT_KEY_COLUMNS),
        )
        flagged = lookup(
            sponsors, _build_start_flags(starts), _get_start_key_columns(starts)
        )
        folds = {"starts": marks_fold(F.col("is_start"), self._carried)}
        if self._paths:
            folds["chain"] = list_fold(self._path_column)
        max_length = None if max_level is None else max(max_level - 1, 1)
        traversed = climb(flagged, folds, max_length)
        # Truncate the chain at the farthest start, since no path begins above it.
        max_distance = F.least(F.array_max("starts.distance"), F.lit(max_length))
        return materialize(
            traversed.filter(F.size("starts") > 0).select(
                *ACCOUNT_KEY_COLUMNS,
                "starts",
                *(
                    [F.slice("chain", 1, max_distance).alias("chain")]
                    if self._paths
                    else []
                ),
                *(F.col(name).alias(f"parent_{name}") for name in self._parent_columns),
            )
        )


def resolve_downline_requests(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the members of the downline of its ``start_id`` in its ``campaign``.

    Each request has its own ``max_level``; null means unlimited depth. Only requested campaigns
    are read, and each downline is computed once and filtered once per distinct limit, however many
    requests share it. A skew join spreads many requests for one large downline across tasks.
    """
    starts = requests.select("campaign", F.col("start_id").alias("id"))
    pruned_roster = roster.filter(in_campaigns(list_campaign_codes(starts)))
    members = Downlines(pruned_roster, starts, paths=False).members()

    request_key = ["campaign", "root_id", "max_level"]
    normalized_requests = requests.withColumnRenamed("start_id", "root_id").fillna(
        {"max_level": ANY_LEVEL}
    )
    candidates = skew_join(
        members,
        normalized_requests.select(*request_key).distinct(),
        ["campaign", "root_id"],
    )
    return skew_join(
        candidates.filter(F.col("level") <= F.col("max_level")),
        normalized_requests,
        request_key,
    )


def with_preorder_position(members: DataFrame) -> DataFrame:
    """Add a 1-based preorder ``position`` within each downline, with siblings in numeric id order."""
    return with_rank(members, ["campaign", "root_id"], ["path"], "position")


def _build_start_flags(starts: DataFrame) -> DataFrame:
    # Put id first in the key so that the partitioning matches that of the current rows.
    return (
        starts.select(*reversed(_get_start_key_columns(starts)))
        .distinct()
        .withColumn("is_start", F.lit(True))
    )


def _expand_to_all_campaigns(starts: DataFrame, roster: DataFrame) -> DataFrame:
    if "campaign" in starts.columns:
        return starts
    campaign_codes = F.lit(list_campaign_codes(roster)).cast("array<bigint>")
    return starts.withColumn("campaign", F.explode(campaign_codes))


def _get_start_key_columns(starts: DataFrame) -> list[str]:
    return [name for name in ACCOUNT_KEY_COLUMNS if name in starts.columns]
