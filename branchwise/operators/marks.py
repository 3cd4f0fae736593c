"""Marks: the members of an account's ancestor chain that satisfy a condition, nearest first.

Branch heads, titled leaders and report starts are all found this way. Only marked members are
propagated during the traversal, so a row's size does not depend on the depth between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.climb import Fold, climb, get_sponsors
from branchwise.operators.joins import join_on_sponsor
from branchwise.operators.roster import current_rows


def self_mark_array(
    is_marked: Column, extra_columns: Sequence[str] = (), distance: int = 0
) -> Column:
    """Return ``[(id, distance, *extra_columns)]`` if the row is marked, else an empty array."""
    mark = F.struct("id", F.lit(distance).alias("distance"), *extra_columns)
    return F.when(is_marked, F.array(mark)).otherwise(F.array())


def marks_fold(
    is_marked: Column, extra_columns: Sequence[str] = (), limit: int | None = None
) -> Fold:
    """Collect the marks on a sponsor's chain, or only the ``limit`` nearest.

    Distances are relative to the sponsor's recruits, so the sponsor itself is at distance 1.
    """

    def merge(lower: Column, upper: Column, steps: Column) -> Column:
        def shift_distance(mark: Column) -> Column:
            return mark.withField("distance", mark.distance + steps)

        # Spark interprets lambdas row by row. The common cases avoid one so they can use codegen.
        merged = (
            F.when(F.size(upper) == 0, lower)
            .when(
                F.size(upper) == 1, F.concat(lower, F.array(shift_distance(upper[0])))
            )
            .otherwise(F.concat(lower, F.transform(upper, shift_distance)))
        )
        return merged if limit is None else F.slice(merged, 1, limit)

    return Fold(
        self_mark_array(is_marked, extra_columns, distance=1), merge, without_repeats
    )


def without_repeats(marks: Column) -> Column:
    """Deduplicate a walk's marks by truncating them where a cycle starts to repeat."""
    return F.slice(marks, 1, F.size(F.array_distinct(marks.id)))


def ancestor_marks(sponsor_marks_column: str) -> Column:
    """Return the marks strictly above an account, given those of its sponsor; never null.

    An account on a cycle is the last member of its sponsor's chain, so its own mark is dropped.
    """
    marks = F.coalesce(sponsor_marks_column, F.array())
    ends_with_self = F.try_element_at(marks, F.lit(-1)).id == F.col("id")
    return F.when(ends_with_self, F.slice(marks, 1, F.size(marks) - 1)).otherwise(marks)


def with_flagged_ancestors(
    roster: DataFrame, flag_column: str, limit: int | None = None
) -> DataFrame:
    """Add ``above``: the id and distance of the ancestors whose ``flag_column`` is true."""
    sponsors = climb(
        get_sponsors(roster, flag_column),
        {"above": marks_fold(F.col(flag_column), limit=limit)},
    )
    joined = join_on_sponsor(
        current_rows(roster), sponsors.select(*ACCOUNT_KEY_COLUMNS, "above")
    )
    return joined.withColumn("above", ancestor_marks("above"))
