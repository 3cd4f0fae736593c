"""Ancestor chains: an account, then its sponsors, stopping before a missing or repeated account.

A chain is an array of ids whose length is the account's depth. Jobs that need only a few of the
ancestors use :mod:`branchwise.operators.marks` instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.climb import Fold, climb, may_repeat, get_sponsors
from branchwise.operators.joins import join_on_sponsor
from branchwise.operators.roster import current_rows


def list_fold(column: str) -> Fold:
    """Collect a column's values along the chain, nearest first. Values repeat on a cycle."""
    return Fold(F.array(column), lambda lower, upper, _: F.concat(lower, upper))


def build_sponsor_chains(
    sponsors: DataFrame,
    max_length: int | None = None,
    folds: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add ``chain``, ``cyclic``, ``stop_id`` and any additional folds to the sponsors.

    ``stop_id`` is the sponsor of the chain's last member: null at a root, a missing id, or, if
    ``cyclic``, the member at which the chain enters its cycle. Neither column is meaningful for a
    chain that was truncated at ``max_length``.
    """
    walks = climb(sponsors, {"walk": list_fold("id"), **(folds or {})}, max_length)
    chain = F.when(may_repeat(max_length), F.array_distinct("walk")).otherwise(
        F.col("walk")
    )
    first_repeated_id = F.get("walk", F.size(chain))
    return walks.withColumns(
        {
            "chain": chain if max_length is None else F.slice(chain, 1, max_length),
            "stop_id": F.when(F.col("cyclic"), first_repeated_id).otherwise(
                F.col("next_id")
            ),
        }
    ).drop("walk", "next_id", "cycle_id")


def attach_chain(accounts: DataFrame, chains: DataFrame) -> DataFrame:
    """Derive each account's ``chain``, ``cyclic`` and ``stop_id`` from those of its sponsor."""
    sponsor_chain = F.coalesce("chain", F.array())
    is_on_cycle = F.array_contains(sponsor_chain, F.col("id"))
    return join_on_sponsor(
        accounts, chains.select(*ACCOUNT_KEY_COLUMNS, "chain", "cyclic", "stop_id")
    ).withColumns(
        {
            "chain": F.concat(
                F.array("id"), F.array_remove(sponsor_chain, F.col("id"))
            ),
            "cyclic": F.coalesce("cyclic", F.lit(False)),
            "stop_id": F.when(F.col("chain").isNull(), F.col("sponsor_id"))
            .when(is_on_cycle, F.col("id"))
            .otherwise(F.col("stop_id")),
        }
    )


def with_chain(roster: DataFrame) -> DataFrame:
    """Add ``chain``, ``cyclic`` and ``stop_id`` to every account."""
    return attach_chain(
        current_rows(roster), build_sponsor_chains(get_sponsors(roster))
    )


def path_from(distance: Column, column: str = "id") -> Column:
    """Return a column's values on the path from the ancestor at ``distance`` down to the account.

    ``chain`` must hold that column's values for the sponsor's chain.
    """
    ancestor_values = F.slice(F.coalesce("chain", F.array()), 1, distance)
    return F.concat(F.reverse(ancestor_values), F.array(column))
