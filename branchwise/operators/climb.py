"""The core tree traversal: fold a value over every sponsor's chain, in all campaigns at once.

A level-by-level traversal needs one Spark job and one full roster scan per level. This module
uses pointer jumping with contraction (Miller and Reif, 1985) instead:

* Only accounts with recruits are traversed. Leaf accounts, usually the majority, get their
  sponsor's result with a single join afterwards.
* Each row holds a *walk*: a segment of its ancestor chain, the values folded over that segment, and
  the next id in the chain. Joining a walk to the walk that starts at that id extends it, so each
  pass multiplies the length covered, and the number of passes is logarithmic in the depth.
* A pass keeps only the walks needed to extend another one, so the working set shrinks quickly. The
  deferred walks are completed at the end, with one join per pass.

There is no depth limit, and cycle detection needs no visited set: two consecutive segments with
the same minimum id have gone once around a cycle, and that id is the cycle's minimum.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.joins import null_safe_join_condition, semi_join
from branchwise.operators.roster import get_current_sponsors, project_roster
from branchwise.scratch import materialize, pin_and_measure, spool

# Joins between two checkpoints. With four, two passes cover about 30 levels and six about 19,000.
JOINS_PER_PASS = 4
# A checkpoint keeps the planner's size estimate, which every join multiplies. After this many
# passes the walks are spooled to reset it, before the estimate itself gets too large to compute.
PASSES_PER_ESTIMATE = 4

# SQL for each walk column: its initial value, and its update after a left join to the next segment.
_WALK_EXPRESSIONS = {
    "next_id": ("sponsor_id", "if(upper_id IS NULL, next_id, upper_next_id)"),
    "steps": ("1", "steps + coalesce(upper_steps, 0)"),
    "lowest_id": ("id", "least(lowest_id, upper_lowest_id)"),
    "cycle_id": (
        "bigint(null)",
        "coalesce(upper_cycle_id, if(upper_lowest_id = lowest_id, lowest_id, cycle_id))",
    ),
    "open": (
        "isnotnull(sponsor_id)",
        "(upper_open AND upper_lowest_id <> lowest_id) IS TRUE",
    ),
}


@dataclass(frozen=True)
class Fold:
    """An aggregation over a chain of sponsors.

    ``start`` is the value for a single account. ``merge(lower, upper, steps)`` combines the values
    of two consecutive segments, of which the lower has ``steps`` accounts; it must be associative.
    A walk goes around a cycle more than once before detecting it, and ``trim`` then removes the
    duplicate contributions from the value.
    """

    start: Column
    merge: Callable[[Column, Column, Column], Column]
    trim: Callable[[Column], Column] | None = None


def sum_fold(value: Column) -> Fold:
    """Sum a value along the chain. The sum overcounts if the chain enters a cycle."""
    return Fold(value.cast("long"), lambda lower, upper, _: lower + upper)


def get_sponsors(roster: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``sponsor_id`` and ``columns`` of all sponsors, plus a few former ones."""
    return materialize(
        get_current_sponsors(
            project_roster(roster, *dict.fromkeys(["sponsor_id", *columns]))
        )
    )


def climb(
    sponsors: DataFrame, folds: Mapping[str, Fold], max_length: int | None = None
) -> DataFrame:
    """Add one column per fold to the result of :func:`get_sponsors`, aggregated over each chain.

    The chain starts at the row itself. ``cyclic`` indicates whether it enters a cycle, and
    ``cycle_id`` is the minimum id on that cycle. Otherwise, ``next_id`` is the missing sponsor at
    which the chain ends, or null at a root.

    Set ``max_length`` if only that many accounts of each chain are needed. Small limits use plain
    joins without checkpointed passes; larger ones may still cover more accounts than requested.
    """
    walks = sponsors.selectExpr(
        "*",
        *(f"{init_sql} AS {name}" for name, (init_sql, _) in _WALK_EXPRESSIONS.items()),
    )
    walks = walks.withColumns({name: fold.start for name, fold in folds.items()})
    extend_walks = _make_walk_extender(folds)
    if max_length is not None and max_length <= JOINS_PER_PASS + 1:
        completed = extend_walks(walks, walks, max_length - 1)
    else:
        deferred_walks, open_count = [], None
        while open_count != 0:
            deferred_walks.append(walks)
            continuations = _get_continuation_walks(
                walks.select(*ACCOUNT_KEY_COLUMNS, *_WALK_EXPRESSIONS, *folds)
            )
            extended = extend_walks(continuations, continuations, JOINS_PER_PASS)
            walks, open_count = pin_and_measure(extended, F.count_if("open"))
            if len(deferred_walks) % PASSES_PER_ESTIMATE == 0:
                walks = spool(walks)
        completed = walks
        for partial_walks in reversed(deferred_walks):
            completed = extend_walks(partial_walks, completed, 1)
    completed = completed.withColumn("cyclic", F.col("cycle_id").isNotNull())
    trimmed_columns = {
        name: F.when(may_repeat(max_length), fold.trim(F.col(name))).otherwise(
            F.col(name)
        )
        for name, fold in folds.items()
        if fold.trim
    }
    return completed.withColumns(trimmed_columns).drop("steps", "lowest_id", "open")


def may_repeat(max_length: int | None) -> Column:
    """Return whether a walk may have revisited an account. A truncated walk can miss a cycle."""
    return F.col("cyclic") if max_length is None else F.lit(True)


def _get_continuation_walks(walks: DataFrame) -> DataFrame:
    """Return the walks that start at the ``next_id`` of an open walk."""
    next_keys = walks.filter("open").select("campaign", F.col("next_id").alias("id"))
    return semi_join(walks, next_keys, ACCOUNT_KEY_COLUMNS)


def _make_walk_extender(
    folds: Mapping[str, Fold],
) -> Callable[[DataFrame, DataFrame, int], DataFrame]:
    """Build a function that appends the next segment to each open walk, ``num_joins`` times."""
    upper_columns = [
        f"{name} AS upper_{name}"
        for name in (*ACCOUNT_KEY_COLUMNS, *_WALK_EXPRESSIONS, *folds)
    ]
    # Completed walks join on their own id and match nothing; a shared next_id would be a hot key.
    join_key = ["campaign", "bigint(if(open, next_id, id))"]
    join_condition = null_safe_join_condition(
        join_key, ["upper_campaign", "bigint(upper_id)"], "climb"
    ) & F.col("open")

    updates = {
        name: F.expr(f"{update_sql} AS {name}")
        for name, (_, update_sql) in _WALK_EXPRESSIONS.items()
    }
    for name, fold in folds.items():
        merged = fold.merge(F.col(name), F.col(f"upper_{name}"), F.col("lower.steps"))
        updates[name] = (
            F.when(F.isnull("upper_id"), F.col(name)).otherwise(merged).alias(name)
        )

    def extend_walks(
        walks: DataFrame, segments: DataFrame, num_joins: int
    ) -> DataFrame:
        upper = segments.selectExpr(*upper_columns)
        columns = [
            updates[name] if name in updates else F.col(name) for name in walks.columns
        ]
        for _ in range(num_joins):
            walks = (
                walks.alias("lower")
                .join(upper, join_condition, "left")
                .select(*columns)
            )
        return walks

    return extend_walks
