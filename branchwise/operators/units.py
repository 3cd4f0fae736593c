"""Breakaway units: an account's volume stops counting for its sponsors once it qualifies.

Qualification depends on which descendants have qualified, so a subtree sum cannot determine it.
The tree is resolved bottom-up instead, many levels at a time:

* Leaves, usually most accounts, are resolved by a column expression and summed per sponsor.
* Every maximal subtree of at most ``PIECE_SPONSORS`` sponsors is a *piece*, which one task resolves
  in a single pass, deepest account first.
* The remaining tree has so few leaves that the next iteration usually finishes it. Only a linear
  chain takes one iteration per ``PIECE_SPONSORS`` levels.
"""

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import cast_to_total_type, total
from branchwise.operators.climb import Fold, climb, get_sponsors, sum_fold
from branchwise.operators.forest import break_cycles, gather
from branchwise.operators.roster import (
    current_rows,
    project_roster,
    require_unique_keys,
)
from branchwise.rules import HOUSE_MAX_ID
from branchwise.scratch import spool

PIECE_SPONSORS = 200_000

_UNIT_COLUMNS = ["unit_size", "unit_qv", "leader_legs"]
_PENDING_COLUMNS = [*ACCOUNT_KEY_COLUMNS, "sponsor_id", *_UNIT_COLUMNS]
_RESOLVED_SCHEMA = (
    "campaign bigint, id bigint, sponsor_id bigint, unit_size bigint, unit_qv decimal(28,2), "
    "leader_legs bigint, qualified boolean"
)


def compute_breakaway_units(
    roster: DataFrame, threshold: Decimal, house_max_id: int = HOUSE_MAX_ID
) -> DataFrame:
    """Return each account's key, ``unit_size``, ``unit_qv``, ``qualified`` and ``leader_legs``.

    A unit is an account plus the units of its non-qualifying recruits. An account qualifies if it
    is not a house account and its unit's ``qv`` reaches the ``threshold``. ``leader_legs`` counts
    the recruits that qualify or have a qualifying descendant. Cycle members never count as recruits.
    """
    require_unique_keys(roster)
    initial_values = {
        "unit_size": F.expr("1L"),
        "unit_qv": cast_to_total_type("qv"),
        "leader_legs": F.expr("0L"),
    }
    sponsors = get_sponsors(roster, "qv")
    accounts = current_rows(project_roster(roster, "sponsor_id", "qv"))
    is_qualified = (F.col("id") > house_max_id) & (F.col("unit_qv") >= threshold)
    leaves = accounts.join(sponsors, ACCOUNT_KEY_COLUMNS, "left_anti").withColumns(
        initial_values
    )
    resolved = [
        spool(leaves.select(*_PENDING_COLUMNS, is_qualified.alias("qualified")))
    ]
    pending = sponsors.withColumns(initial_values).select(*_PENDING_COLUMNS)
    while not pending.isEmpty():
        pending_with_sizes = spool(
            _with_subtree_size(spool(_add_recruit_totals(pending, resolved[-1])))
        )
        fits_in_task = F.col("subtree") <= PIECE_SPONSORS
        subtrees = _partition_by_tree(
            pending_with_sizes.filter(fits_in_task).select(*_PENDING_COLUMNS)
        )
        resolved.append(spool(_resolve_units(subtrees, threshold, house_max_id)))
        pending = pending_with_sizes.filter(~fits_in_task).select(*_PENDING_COLUMNS)
    all_units = reduce(DataFrame.unionByName, resolved)
    return all_units.select(
        *ACCOUNT_KEY_COLUMNS, "unit_size", "unit_qv", "qualified", "leader_legs"
    )


def _add_recruit_totals(sponsors: DataFrame, recruits: DataFrame) -> DataFrame:
    """Add the contributions of resolved recruits to their pending sponsors' unit totals."""
    contributions = recruits.selectExpr(
        "campaign",
        "sponsor_id AS id",
        "if(qualified, 0, unit_size) AS unit_size",
        "if(qualified, 0, unit_qv) AS unit_qv",
        "bigint(qualified OR leader_legs > 0) AS leader_legs",
    )
    return (
        sponsors.withColumn("is_open", F.lit(True))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            F.max("sponsor_id"),
            F.sum("unit_size"),
            total("unit_qv"),
            F.sum("leader_legs"),
            F.bool_or("is_open"),
        )
        .toDF(*_PENDING_COLUMNS, "is_open")
        .filter("is_open")
        .drop("is_open")
    )


def _with_subtree_size(sponsors: DataFrame) -> DataFrame:
    """Add ``subtree``, an upper bound on subtree size, and clear cycle members' ``sponsor_id``."""
    forest = break_cycles(climb(sponsors, {})).withColumn("subtree", F.expr("1L"))
    subtree_sizes = gather(forest, {"subtree": F.sum})
    return subtree_sizes.withColumn(
        "sponsor_id", F.when(F.isnull("lap"), F.col("sponsor_id"))
    )


def _partition_by_tree(sponsors: DataFrame) -> DataFrame:
    """Co-locate each tree of a forest in one partition, sorting recruits before their sponsors."""
    folds = {
        "piece": Fold(F.col("id"), lambda lower, upper, _: upper),
        "depth": sum_fold(F.lit(1)),
    }
    partitioned = climb(sponsors, folds).repartition("campaign", "piece")
    return partitioned.sortWithinPartitions(
        "campaign", "piece", F.desc("depth")
    ).select(*_PENDING_COLUMNS)


def _resolve_units(
    subtrees: DataFrame, threshold: Decimal, house_max_id: int
) -> DataFrame:
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recruit_totals = defaultdict(lambda: (0, 0, 0))
        for batch in batches:
            units = []
            for campaign, account_id, sponsor_id, *own_totals in zip(
                *batch.to_pydict().values(), strict=True
            ):
                size, qv, legs = map(
                    sum,
                    zip(
                        own_totals,
                        recruit_totals.pop((campaign, account_id), (0, 0, 0)),
                    ),
                )
                is_qualified = account_id > house_max_id and qv >= threshold
                contribution = (0, 0, 1) if is_qualified else (size, qv, min(legs, 1))
                sponsor_key = (campaign, sponsor_id)
                recruit_totals[sponsor_key] = tuple(
                    map(sum, zip(contribution, recruit_totals[sponsor_key]))
                )
                units.append(
                    (campaign, account_id, sponsor_id, size, qv, legs, is_qualified)
                )
            row_type = pa.struct([*batch.schema, ("qualified", pa.bool_())])
            yield pa.RecordBatch.from_struct_array(pa.array(units, row_type))

    id_casts = {
        name: F.col(name).cast("long") for name in (*ACCOUNT_KEY_COLUMNS, "sponsor_id")
    }
    return subtrees.withColumns(id_casts).mapInArrow(
        resolve_partition, _RESOLVED_SCHEMA
    )
