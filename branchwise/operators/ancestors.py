"""Jump tables for upline and lowest common ancestor queries, without storing full sponsor chains.

Distances are written in base ``RADIX``, and each digit has a table of its jump targets. A digit's
table only contains accounts that are deep enough for it, so the tables shrink quickly. Any lookup
takes one join per digit, regardless of depth.

Each cycle is broken at the sponsor edge of its smallest id. A chain that enters a cycle thus has
two *segments*: one up to that cut account, and one from the cut account's sponsor upwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.operators.climb import climb
from branchwise.operators.forest import CYCLE_KEY, RADIX, with_ancestors
from branchwise.operators.joins import lookup, semi_join
from branchwise.operators.roster import current_rows, project_roster
from branchwise.scratch import materialize, spool


class JumpTables:
    """Ancestor lookups for the accounts identified by ``query_keys``."""

    def __init__(self, roster: DataFrame, query_keys: DataFrame) -> None:
        edges = project_roster(roster, "sponsor_id")
        query_keys = query_keys.select(*ACCOUNT_KEY_COLUMNS)
        node_keys = edges.select(
            "campaign", F.col("sponsor_id").alias("id")
        ).unionByName(query_keys)
        nodes = spool(
            climb(
                materialize(
                    current_rows(semi_join(edges, node_keys, ACCOUNT_KEY_COLUMNS))
                ),
                {},
            )
        )
        is_cycle_cut = F.col("id").eqNullSafe(F.col("cycle_id"))
        is_root = ~F.col("cyclic") & F.col("sponsor_id").eqNullSafe(F.col("next_id"))
        self._tables = _build_jump_tables(nodes.filter(~is_cycle_cut & ~is_root))

        reentries = nodes.filter(is_cycle_cut).select(
            *CYCLE_KEY, F.col("sponsor_id").alias("id")
        )
        starts = semi_join(
            nodes,
            query_keys.unionByName(reentries.select(*ACCOUNT_KEY_COLUMNS)),
            ACCOUNT_KEY_COLUMNS,
        )
        starts = spool(self._with_depth(starts))
        ending = F.when(F.col("cyclic"), "cycle").when(F.isnull("next_id"), "top")
        self._first = semi_join(starts, query_keys, ACCOUNT_KEY_COLUMNS).select(
            *CYCLE_KEY,
            F.col("id").alias("start_id"),
            ending.otherwise("absent").alias("ending"),
            F.lit(0).alias("distance"),
            "id",
            "depth",
        )
        after_cut = self._first.withColumn("distance", F.col("depth") + 1).drop(
            "id", "depth"
        )
        reentry_depths = semi_join(starts, reentries, ACCOUNT_KEY_COLUMNS).select(
            *CYCLE_KEY, "id", "depth"
        )
        self._stretches = self._first.unionByName(
            lookup(after_cut, reentry_depths, CYCLE_KEY, "inner")
        )

    def uplines(self) -> DataFrame:
        """Return each chain member's ``id`` and ``distance``, per ``campaign`` and ``start_id``.

        The last member's ``ending`` is ``top``, ``absent`` (its sponsor has no row) or ``cycle``.
        """
        members = self._stretches.select(
            "campaign", "start_id", "ending", "distance", "id"
        )
        for digit in reversed(range(len(self._tables))):
            members = (
                self._with_jumps(members, digit, "id")
                .drop("id")
                .select("*", F.posexplode("id_jumps").alias("count", "id"))
                .withColumn(
                    "distance", F.col("distance") + F.col("count") * RADIX**digit
                )
                .select(*members.columns)
            )
        max_distance = F.max("distance").over(
            Window.partitionBy("campaign", "start_id")
        )
        return (
            members.groupBy("campaign", "start_id", "ending", "id")
            .agg(F.min("distance").alias("distance"))
            .withColumn(
                "ending", F.when(F.col("distance") == max_distance, F.col("ending"))
            )
        )

    def common_uplines(self, pairs: DataFrame) -> DataFrame:
        """Find the lowest common ancestor for each ``campaign``, ``one_id`` and ``other_id``.

        ``common_id`` is the first account in ``one_id``'s chain that is also in ``other_id``'s, at
        ``one_distance`` and ``other_distance``. Pairs with no common ancestor are omitted.
        """
        pair_key = ["campaign", "one_id", "other_id"]
        left = self._first.selectExpr(
            "campaign", "start_id AS one_id", "id AS one", "depth"
        )
        right = self._stretches.selectExpr(
            "campaign",
            "start_id AS other_id",
            "id AS other",
            "distance",
            "depth AS other_depth",
        )
        df = lookup(
            pairs.select(*pair_key).distinct(), left, ["campaign", "one_id"], "inner"
        )
        df = lookup(df, right, ["campaign", "other_id"], "inner")

        depth_diff = F.col("depth") - F.col("other_depth")
        deeper_first = {
            "one": F.when(depth_diff > 0, F.col("one")).otherwise(F.col("other")),
            "other": F.when(depth_diff > 0, F.col("other")).otherwise(F.col("one")),
        }
        aligned = materialize(
            self._lifted(df.withColumns(deeper_first), "one", F.abs(depth_diff))
        )
        candidate = F.struct(
            (F.col("steps") + F.greatest(depth_diff, F.lit(0))).alias("one_distance"),
            (F.expr("steps + distance") + F.greatest(-depth_diff, F.lit(0))).alias(
                "other_distance"
            ),
            "common_id",
        )
        matched = self._converged(aligned).filter(F.col("common_id").isNotNull())
        return (
            matched.groupBy(*pair_key)
            .agg(F.min(candidate).alias("first"))
            .select(*pair_key, "first.*")
        )

    def _with_depth(self, accounts: DataFrame) -> DataFrame:
        df = accounts.withColumns({"top": F.col("id"), "depth": F.lit(0)})
        for digit in reversed(range(len(self._tables))):
            longest_jump = {
                "top": F.element_at("top_jumps", -1),
                "depth": F.col("depth") + (F.size("top_jumps") - 1) * RADIX**digit,
            }
            df = (
                self._with_jumps(df, digit, "top")
                .withColumns(longest_jump)
                .drop("top_jumps")
            )
        return df.drop("top")

    def _lifted(self, df: DataFrame, column: str, steps: Column) -> DataFrame:
        """Replace the account in ``column`` with its ancestor ``steps`` levels up."""
        for digit in range(len(self._tables)):
            n_jumps = (F.floor(steps / RADIX**digit) % RADIX).cast("int")
            joined = self._with_jumps(df, digit, column)
            df = joined.withColumn(column, F.get(f"{column}_jumps", n_jumps)).select(
                *df.columns
            )
        return df

    def _converged(self, df: DataFrame) -> DataFrame:
        """Add the lowest common ancestor as ``common_id`` and the distance to it as ``steps``.

        ``one`` and ``other`` must have equal depth. For each digit, both take the longest jump
        that leaves them on different nodes.
        """
        df = df.withColumn("apart", F.lit(0))
        n_differing = F.size(F.array_except("one_jumps", "other_jumps"))
        n_jumps = F.greatest(n_differing - 1, F.lit(0))
        for digit in reversed(range(len(self._tables))):
            updates = {
                "common_id": F.get("one_jumps", n_differing),
                "steps": F.col("apart") + n_differing * RADIX**digit,
                "apart": F.col("apart") + n_jumps * RADIX**digit,
                "one": F.get("one_jumps", n_jumps),
                "other": F.get("other_jumps", n_jumps),
            }
            joined = self._with_jumps(
                self._with_jumps(df, digit, "one"), digit, "other"
            )
            df = joined.withColumns(updates).drop("one_jumps", "other_jumps")
        return df

    def _with_jumps(self, df: DataFrame, digit: int, column: str) -> DataFrame:
        """Add ``<column>_jumps``: targets of 0 to ``RADIX`` jumps at this digit, up to the root."""
        join_key = ["campaign", column]
        jumps_col = f"{column}_jumps"
        joined = lookup(df, self._tables[digit].toDF(*join_key, jumps_col), join_key)
        return joined.withColumn(jumps_col, F.coalesce(jumps_col, F.array(column)))


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    pointers = edges.select(
        *ACCOUNT_KEY_COLUMNS, F.col("sponsor_id").alias("parent_id")
    )
    jumps = F.array_compact(
        F.array_append("ancestors", F.col("parent_id").cast("long"))
    )
    tables = []
    while not (tables and pointers.isEmpty()):
        table = spool(with_ancestors(pointers))
        tables.append(table.select(*ACCOUNT_KEY_COLUMNS, jumps))
        pointers = table.filter(F.col("parent_id").isNotNull()).drop("ancestors")
    return tables
