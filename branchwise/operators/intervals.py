"""Nested-interval numbering, which turns a descendant check into a range comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import zero_if_null
from branchwise.operators.climb import Fold, climb, sum_fold
from branchwise.operators.joins import join_on_sponsor
from branchwise.operators.ordered import with_running_aggregates
from branchwise.operators.rollup import Rollup
from branchwise.scratch import spool


def build_interval_index(roster: DataFrame) -> DataFrame:
    """Number each campaign's forest in preorder, with roots and siblings in id order.

    A root (``head_id``) has a null or missing sponsor; accounts on or below a cycle have no root
    and are excluded. Each downline spans exactly the range ``position`` to ``last_position``.

    No campaign is sorted as a whole. An account's ``offset`` from its sponsor is one more than the
    total size of its preceding siblings' subtrees. Its position is the sum of the offsets on its
    chain.
    """
    rollup = Rollup(roster)
    parents = rollup.sponsors.select(
        *ACCOUNT_KEY_COLUMNS, F.col("id").alias("parent_id")
    )
    subtree_sizes = join_on_sponsor(
        rollup.subtrees().select(*ACCOUNT_KEY_COLUMNS, "sponsor_id", "size"), parents
    )
    running_totals = with_running_aggregates(
        subtree_sizes, ["campaign", "parent_id"], ["id"], {"taken": "size"}
    )
    offsets = spool(
        running_totals.withColumn("offset", F.col("taken") - F.col("size") + 1)
    )

    folds = {
        "head_id": Fold(
            F.when(F.col("parent_id").isNull(), F.col("id")), lambda _, upper, __: upper
        ),
        "sponsor_level": sum_fold(F.lit(1)),
        "sponsor_position": sum_fold(F.col("offset")),
    }
    sponsors = climb(offsets.filter(F.col("size") > 1), folds).select(
        *ACCOUNT_KEY_COLUMNS, *folds
    )

    position = zero_if_null("sponsor_position") + F.col("offset")
    return (
        join_on_sponsor(offsets, sponsors)
        .filter(F.col("parent_id").isNull() | F.col("head_id").isNotNull())
        .select(
            *ACCOUNT_KEY_COLUMNS,
            F.coalesce("head_id", "id").alias("head_id"),
            (zero_if_null("sponsor_level") + 1).cast("int").alias("level"),
            position.alias("position"),
            (position + F.col("size") - 1).alias("last_position"),
        )
    )
