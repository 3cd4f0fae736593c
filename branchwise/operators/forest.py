"""Build a forest from sponsor links and aggregate values over its subtrees, at any depth.

Each cycle is broken above its minimum id, so its members form a path from that account's sponsor
up to the account itself. No row stores a chain, and no sponsor is paired with all its ancestors.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.climb import PASSES_PER_ESTIMATE, climb, sum_fold
from branchwise.operators.joins import lookup, null_safe_join_condition
from branchwise.scratch import pin_and_measure, spool

CYCLE_KEY = ["campaign", "cycle_id"]

# A pass multiplies the levels covered by this: two passes cover 36 levels, and six 46,656.
RADIX = 6


def break_cycles(traversed: DataFrame) -> DataFrame:
    """Add an acyclic ``parent_id`` to the result of :func:`climb`, removing one edge per cycle.

    ``lap`` is 0 for the sponsor that a removed edge pointed to, and null otherwise.
    """
    is_cycle_root = F.col("id").eqNullSafe(F.col("cycle_id"))
    cycle_starts = traversed.filter(is_cycle_root).select(
        "campaign", F.col("sponsor_id").alias("id"), F.lit(0).alias("lap")
    )
    forest = traversed.withColumn(
        "parent_id", F.when(~is_cycle_root, F.col("sponsor_id"))
    )
    return forest.drop("cyclic", "next_id").join(
        cycle_starts, ACCOUNT_KEY_COLUMNS, "left"
    )


def gather(
    forest: DataFrame,
    aggregations: Mapping[str, Callable[[Column], Column]],
    depth_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace columns in the result of :func:`break_cycles` with aggregates over each subtree.

    ``aggregations`` must be able to combine their own partial results. Each of ``depth_columns``
    becomes the subtree's maximum of value plus distance. The same rule numbers a cycle's members
    bottom-up in ``lap``, which is null for other rows.

    Each row holds a partial aggregate of the levels just below it and a pointer to the ancestor
    that many levels up. A pass propagates the aggregate to the ancestors at the first few multiples
    of that stride, and the next multiple becomes the new stride.
    """
    passthrough_columns = [
        name
        for name in forest.columns
        if name not in (*ACCOUNT_KEY_COLUMNS, "lap", *depth_columns, *aggregations)
    ]
    hops = F.col("hops")
    nodes, num_passes, open_count = forest, 0, None
    while open_count != 0:
        distance = hops * RADIX**num_passes
        aggregated = (
            with_ancestors(nodes)
            .drop("id")
            .select("*", F.posexplode("ancestors").alias("hops", "id"))
            .filter(F.col("id").isNotNull())
            .groupBy(*ACCOUNT_KEY_COLUMNS)
            .agg(
                F.min(hops).alias("hops"),
                *(F.min_by(name, hops).alias(name) for name in passthrough_columns),
                *(
                    F.max(F.col(name) + distance).alias(name)
                    for name in ("lap", *depth_columns)
                ),
                *(
                    agg_func(F.col(name)).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
        )
        nodes, open_count = pin_and_measure(
            aggregated.filter(hops == 0).drop("hops"), F.count("parent_id")
        )
        num_passes += 1
        if num_passes % PASSES_PER_ESTIMATE == 0:
            nodes = spool(nodes)
    return nodes.drop("parent_id")


def filter_cycle_members(traversed: DataFrame) -> DataFrame:
    """Filter the result of :func:`climb` to sponsors that lie on a cycle, not merely below one."""
    return gather(break_cycles(traversed.filter("cyclic")), {}).filter(
        F.col("lap").isNotNull()
    )


def with_chain_count(traversed: DataFrame, column: str, value: Column) -> DataFrame:
    """Correct the overcount that cycles cause in ``column``, the result of ``sum_fold(value)``.

    Also adds ``cycle_recruit_id``: for a member of a cycle, its recruit on that cycle.
    """
    traversed = spool(traversed)
    acyclic = traversed.filter("NOT cyclic").withColumn(
        "cycle_recruit_id", F.lit(None).cast("long")
    )
    if traversed.filter("cyclic").isEmpty():
        return acyclic
    cycle_members = filter_cycle_members(traversed)
    cycle_totals = cycle_members.groupBy(*CYCLE_KEY).agg(F.sum(value).alias("around"))
    entry_points = lookup(cycle_members, cycle_totals, CYCLE_KEY).select(
        "campaign",
        F.col("sponsor_id").alias("id"),
        F.col("id").alias("cycle_recruit_id"),
        "around",
    )
    # Truncate each chain where it enters its cycle, and use the cycle's total at that account.
    cyclic = spool(
        traversed.filter("cyclic")
        .drop(column)
        .join(entry_points, ACCOUNT_KEY_COLUMNS, "left")
    )
    next_sponsor_id = F.when(F.col("around").isNull(), F.col("sponsor_id")).alias(
        "sponsor_id"
    )
    truncated = cyclic.select(
        *ACCOUNT_KEY_COLUMNS, next_sponsor_id, F.coalesce("around", value).alias("own")
    )
    counts = climb(truncated, {column: sum_fold(F.col("own"))}).select(
        *ACCOUNT_KEY_COLUMNS, column
    )
    return acyclic.unionByName(cyclic.drop("around").join(counts, ACCOUNT_KEY_COLUMNS))


def with_ancestors(nodes: DataFrame) -> DataFrame:
    """Add ``ancestors``: the row's id and the next ``RADIX - 1`` ids reached via ``parent_id``.

    ``parent_id`` is advanced past those ancestors.
    """
    pointers = nodes.filter(F.col("parent_id").isNotNull()).selectExpr(
        "campaign AS upper_campaign", "id AS upper_id", "parent_id AS upper_parent_id"
    )
    # Rows that have reached a root join on their own id and match nothing, avoiding a null hot key.
    join_key = ["campaign", "bigint(coalesce(parent_id, id))"]
    join_condition = null_safe_join_condition(
        join_key, ["upper_campaign", "bigint(upper_id)"], "gather"
    )
    updates = {
        "ancestors": F.array_append("ancestors", F.col("parent_id").cast("long")),
        "parent_id": F.col("upper_parent_id"),
    }
    nodes = nodes.withColumn("ancestors", F.array(F.col("id").cast("long")))
    columns = [updates.get(name, F.col(name)).alias(name) for name in nodes.columns]
    for _ in range(RADIX - 1):
        nodes = nodes.join(
            pointers, join_condition & F.col("parent_id").isNotNull(), "left"
        ).select(columns)
    return nodes
