"""Headcounts and amounts aggregated over each account's downline."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import cast_to_total_type, zero_if_null, total
from branchwise.operators.chains import build_sponsor_chains
from branchwise.operators.climb import climb, get_sponsors
from branchwise.operators.forest import CYCLE_KEY, break_cycles, gather
from branchwise.operators.joins import join_on_sponsor, lookup
from branchwise.operators.ordered import with_running_aggregates
from branchwise.operators.roster import (
    current_rows,
    project_roster,
    require_unique_keys,
)
from branchwise.scratch import spool


class Rollup:
    """Aggregates account ``amounts`` up the tree, to ``max_level`` or to unlimited depth.

    Leaves (accounts without recruits) are pre-aggregated per sponsor, so only sponsors propagate
    their sums. At unlimited depth, the work per sponsor is logarithmic in the depth of the tree.
    """

    def __init__(
        self,
        roster: DataFrame,
        amounts: Sequence[str] = (),
        max_level: int | None = None,
        validate: bool = True,
    ) -> None:
        if validate:
            require_unique_keys(roster)
        self._max_level = max_level
        self._sums = {"size": F.sum} | dict.fromkeys(amounts, total)
        initial_values = {"size": F.lit(1).cast("bigint")} | {
            name: cast_to_total_type(name) for name in amounts
        }
        accounts = spool(current_rows(project_roster(roster, "sponsor_id", *amounts)))
        self.sponsors = get_sponsors(accounts, *amounts).withColumns(initial_values)
        self._leaves = accounts.join(
            self.sponsors.select(*ACCOUNT_KEY_COLUMNS), ACCOUNT_KEY_COLUMNS, "left_anti"
        ).withColumns(initial_values)
        self._leaf_sums = self._leaves.groupBy(
            "campaign", F.col("sponsor_id").alias("id")
        ).agg(F.struct(*self._summed()).alias("leaves"))

    def groups(self) -> DataFrame:
        """Return each account's ``sponsor_id`` and downline ``size``, ``depth`` and amounts."""
        if self._max_level is None:
            cycle_totals = self._cycle_members().select(
                *ACCOUNT_KEY_COLUMNS, "sponsor_id", "around.*"
            )
            return self.subtrees().unionByName(
                cycle_totals.join(self._cycle_depths(), ACCOUNT_KEY_COLUMNS)
            )
        sponsor_totals = (
            self.levels()
            .groupBy(*ACCOUNT_KEY_COLUMNS)
            .agg(F.max("level").alias("depth"), *self._summed())
        )
        sponsors = self.sponsors.select(*ACCOUNT_KEY_COLUMNS, "sponsor_id").join(
            sponsor_totals, ACCOUNT_KEY_COLUMNS
        )
        return sponsors.unionByName(self._leaves.withColumn("depth", F.lit(1)))

    def subtrees(self) -> DataFrame:
        """Return :meth:`groups` at unlimited depth, excluding accounts on a cycle."""
        sponsors = self._gathered.filter(F.col("lap").isNull()).select(
            *self._leaves.columns, "depth"
        )
        return sponsors.unionByName(self._leaves.withColumn("depth", F.lit(1)))

    def legs(self) -> DataFrame:
        """Return the leg ``size`` and amounts for each recruit whose sponsor is in the roster.

        A leg is the recruit's downline at any depth, but on a cycle it stops before the sponsor.
        """
        acyclic_legs = join_on_sponsor(
            self.subtrees().drop("depth"),
            self.sponsors.select(*ACCOUNT_KEY_COLUMNS),
            "inner",
        )
        members = self._cycle_members().filter(F.col("id") != F.col("sponsor_id"))
        sponsor_totals = members.select(
            *ACCOUNT_KEY_COLUMNS, F.struct(*self._sums).alias("above")
        )

        def compute_leg_total(name: str) -> Column:
            subtree_total = F.when(
                F.col("id") != F.col("cycle_id"), F.col(name)
            ).otherwise(0)
            leg_total = F.col("around")[name] - F.col("above")[name] + subtree_total
            return leg_total.cast(acyclic_legs.schema[name].dataType).alias(name)

        cyclic_legs = join_on_sponsor(members, sponsor_totals).select(
            *ACCOUNT_KEY_COLUMNS, "sponsor_id", *map(compute_leg_total, self._sums)
        )
        return acyclic_legs.unionByName(cyclic_legs)

    def levels(self) -> DataFrame:
        """Return ``size`` and amounts for each sponsor and non-empty ``level`` of its downline."""
        exploded_totals = F.posexplode(F.array(F.struct(*self._sums), "leaves")).alias(
            "below", "part"
        )
        contributions = (
            build_sponsor_chains(self.sponsors, self._max_level)
            .join(self._leaf_sums, ACCOUNT_KEY_COLUMNS, "left")
            .select("campaign", "chain", exploded_totals)
            .filter(F.col("part").isNotNull())
            .select(
                "campaign",
                "below",
                "part.*",
                F.posexplode("chain").alias("distance", "id"),
            )
            .withColumn("level", F.col("distance") + F.col("below") + 1)
        )
        if self._max_level is not None:
            contributions = contributions.filter(F.col("level") <= self._max_level)
        return contributions.groupBy(*ACCOUNT_KEY_COLUMNS, "level").agg(*self._summed())

    @cached_property
    def _gathered(self) -> DataFrame:
        totals_with_leaves = {
            name: (F.col(name) + zero_if_null(f"leaves.{name}")).cast(
                self.sponsors.schema[name].dataType
            )
            for name in self._sums
        }
        leaf_levels = F.col("leaves").isNotNull().cast("int")
        totals_with_leaves |= {"leaf_levels": leaf_levels, "depth": leaf_levels + 1}
        sponsors = climb(self.sponsors, {}).join(
            self._leaf_sums, ACCOUNT_KEY_COLUMNS, "left"
        )
        forest = break_cycles(
            spool(sponsors.withColumns(totals_with_leaves).drop("leaves"))
        )
        return gather(forest, self._sums, ["depth"])

    def _cycle_members(self) -> DataFrame:
        """Return cycle members with their cycle's totals in ``around``.

        These equal the subtree totals of the member with the smallest id.
        """
        members = self._gathered.filter(F.col("lap").isNotNull())
        cycles = members.filter(F.col("id") == F.col("cycle_id")).select(
            *CYCLE_KEY,
            (F.col("lap") + 1).alias("length"),
            F.struct(*self._sums).alias("around"),
        )
        return lookup(members, cycles, CYCLE_KEY, "inner")

    def _cycle_depths(self) -> DataFrame:
        """Return the downline depth of each cycle member.

        The deepest descendant is either in the member's own subtree, or below a member reached
        through the link that was removed to break the cycle.
        """
        off_cycle_depths = (
            self._gathered.filter("cycle_id IS NOT NULL AND lap IS NULL")
            .groupBy("campaign", F.col("sponsor_id").alias("id"))
            .agg(F.max("depth").alias("hangs"))
        )
        members = self._cycle_members().join(
            off_cycle_depths, ACCOUNT_KEY_COLUMNS, "left"
        )
        members_with_slack = members.withColumn(
            "slack", F.col("lap") - F.greatest("hangs", "leaf_levels")
        )
        members = with_running_aggregates(
            members_with_slack, CYCLE_KEY, [F.desc("lap")], {}, {"least_slack": "slack"}
        )
        min_slack = members.filter(F.col("lap") > 0).select(
            *ACCOUNT_KEY_COLUMNS, F.col("least_slack").alias("beyond")
        )
        wraparound_depth = F.col("lap") + F.col("length") + 1 - F.col("beyond")
        return join_on_sponsor(members, min_slack).select(
            *ACCOUNT_KEY_COLUMNS, F.greatest("depth", wraparound_depth).alias("depth")
        )

    def _summed(self) -> list[Column]:
        return [
            agg_func(F.col(name)).alias(name) for name, agg_func in self._sums.items()
        ]
