"""Label each account with its topline (the top account of its branch) and its generation below it.

A *root* has no sponsor or a house account as its sponsor, and a *head* is a root that is not a
house account itself. An account belongs to the farthest head on its sponsor chain. A house account
therefore never heads a branch, but if it is inside one, its recruits inherit that branch. A root
without a head above it is its own topline. Orphans and detached cycles get no labels.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, is_branch_head, is_root
from branchwise.operators.chains import path_from, build_sponsor_chains
from branchwise.operators.climb import Fold, climb, get_sponsors
from branchwise.operators.joins import join_on_sponsor
from branchwise.operators.marks import (
    ancestor_marks,
    marks_fold,
    self_mark_array,
    without_repeats,
)
from branchwise.operators.roster import current_rows, require_unique_keys
from branchwise.rules import HOUSE_MAX_ID

BRANCH_KEY = ["campaign", "topline_id"]


class Toplines:
    """Traverses the roster's sponsor chains once and reuses the result for several branch queries.

    Results cover all accounts, or the ``shown`` rows: any rows with an account key and sponsor,
    such as a wider or filtered view of the roster. With ``paths``, they include the ``path`` of ids
    from the topline down to each account.

    A roster without ``row_id`` is rejected if it has a null or duplicate key; pass
    ``validate=False`` to skip this check. Pass ``sponsors`` to reuse precomputed sponsor rows.

    The roster may be a subset of a tree, provided it includes all descendants of its accounts.
    ``above`` then supplies the sponsors outside the subset, with their labels.

    ``heads_only`` makes the traversal cheaper, but :meth:`cyclic_roots` is then unavailable.
    """

    def __init__(
        self,
        roster: DataFrame,
        house_max_id: int = HOUSE_MAX_ID,
        paths: bool = False,
        validate: bool = True,
        sponsors: DataFrame | None = None,
        above: DataFrame | None = None,
        heads_only: bool = False,
    ) -> None:
        if validate:
            require_unique_keys(roster)
        self._accounts = current_rows(roster)
        self._house_max_id = house_max_id
        self._paths, self._heads_only = paths, heads_only
        sponsors = get_sponsors(roster) if sponsors is None else sponsors
        roots_fold = marks_fold(
            (is_branch_head if heads_only else is_root)(house_max_id)
        )
        if above is not None:
            sponsors = sponsors.unionByName(
                _to_terminal_sponsors(above), allowMissingColumns=True
            )
            roots_fold = replace(
                roots_fold, start=F.coalesce("known_roots", roots_fold.start)
            )
        folds = {"roots": roots_fold}
        self._sponsors = (
            build_sponsor_chains(sponsors, folds=folds)
            if paths
            else climb(sponsors, folds)
        )

    def labelled(self, shown: DataFrame | None = None) -> DataFrame:
        """Return the accounts with ``topline_id`` and ``generation`` (1 for the topline itself)."""
        # Only the last head is needed or, for that head itself on a cycle, the one before it.
        # Extracting both per sponsor avoids array operations on the far more numerous accounts.
        head_indexes = {"_last_head": -1, "_head_before": -2}
        head_columns = {
            name: F.try_element_at("heads", F.lit(index))
            for name, index in head_indexes.items()
        }
        sponsors = self._sponsor_heads().withColumns(head_columns).drop("heads")
        head = F.expr("if(_last_head.id = id, _head_before, _last_head)")
        is_root_account = is_root(self._house_max_id)
        labelled = join_on_sponsor(
            self._accounts if shown is None else shown, sponsors
        ).withColumns(
            {
                "topline_id": F.coalesce(head.id, F.when(is_root_account, F.col("id"))),
                "generation": F.coalesce(head.distance + 1, F.when(is_root_account, 1)),
            }
        )
        return self._with_path(labelled.drop(*head_columns))

    def members(self, shown: DataFrame | None = None) -> DataFrame:
        """Return one row per account and head on its chain, with its generation below that head."""
        heads = F.concat(self_mark_array(is_branch_head(self._house_max_id)), "heads")
        return self._with_path(
            self._with_heads(shown)
            .withColumn("head", F.explode(heads))
            .withColumns(
                {
                    "topline_id": F.col("head.id"),
                    "generation": F.col("head.distance") + 1,
                }
            )
            .drop("heads", "head")
        )

    def cyclic_roots(self) -> DataFrame:
        """Return the key, ``sponsor_id`` and ``cycle_length`` of each root on a sponsor cycle."""
        if self._heads_only:
            raise ValueError(
                "a climb of heads only does not know the house accounts on a cycle"
            )
        cyclic_sponsors = self._sponsors.filter("cyclic")
        roots = cyclic_sponsors.filter(is_root(self._house_max_id)).select(
            *ACCOUNT_KEY_COLUMNS, "sponsor_id"
        )
        last_roots = cyclic_sponsors.select(
            *ACCOUNT_KEY_COLUMNS,
            F.try_element_at("roots", F.lit(-1)).alias("last_root")
        )
        return (
            join_on_sponsor(roots, last_roots, "inner")
            .filter(F.col("last_root.id") == F.col("id"))
            .select(
                *ACCOUNT_KEY_COLUMNS,
                "sponsor_id",
                F.col("last_root.distance").alias("cycle_length")
            )
        )

    def _with_heads(self, shown: DataFrame | None) -> DataFrame:
        shown = self._accounts if shown is None else shown
        return join_on_sponsor(shown, self._sponsor_heads()).withColumn(
            "heads", ancestor_marks("heads")
        )

    def _sponsor_heads(self) -> DataFrame:
        heads = F.filter("roots", lambda root: root.id > self._house_max_id).alias(
            "heads"
        )
        return self._sponsors.select(
            *ACCOUNT_KEY_COLUMNS, heads, *(["chain"] if self._paths else [])
        )

    def _with_path(self, labelled: DataFrame) -> DataFrame:
        if not self._paths:
            return labelled
        return labelled.withColumn("path", path_from(F.col("generation") - 1)).drop(
            "chain"
        )


def assign_toplines(
    roster: DataFrame, house_max_id: int = HOUSE_MAX_ID, validate: bool = True
) -> DataFrame:
    """Add ``topline_id`` and ``generation`` to every account, overwriting any existing values."""
    return Toplines(roster, house_max_id, validate=validate, heads_only=True).labelled()


def with_leg(roster: DataFrame, house_max_id: int = HOUSE_MAX_ID) -> DataFrame:
    """Add ``topline_id`` and ``leg_id`` for accounts below a topline.

    ``leg_id`` is the topline's direct recruit on the account's sponsor chain.
    """

    def merge_segments(lower: Column, upper: Column, _: Column) -> Column:
        def fill_leg_id(head: Column) -> Column:
            return head.withField("leg_id", F.coalesce(head.leg_id, lower.last_id))

        return upper.withField(
            "heads", F.concat(lower.heads, F.transform(upper.heads, fill_leg_id))
        )

    def deduplicate_heads(segment: Column) -> Column:
        return segment.withField("heads", without_repeats(segment.heads))

    own_head = F.array(F.struct("id", F.lit(None).cast("long").alias("leg_id")))
    heads = F.when(is_branch_head(house_max_id), own_head).otherwise(F.array())
    heads_fold = Fold(
        F.struct(F.col("id").alias("last_id"), heads.alias("heads")),
        merge_segments,
        deduplicate_heads,
    )
    sponsors = climb(get_sponsors(roster), {"line": heads_fold}).select(
        *ACCOUNT_KEY_COLUMNS, "line.heads"
    )
    topline = F.try_element_at(ancestor_marks("heads"), F.lit(-1))
    leg_id = F.when(topline.isNotNull(), F.coalesce(topline.leg_id, "id"))
    joined = join_on_sponsor(current_rows(roster), sponsors)
    return joined.withColumns({"topline_id": topline.id, "leg_id": leg_id}).drop(
        "heads"
    )


def _to_terminal_sponsors(labelled: DataFrame) -> DataFrame:
    """Build sponsor rows that end a traversal, keeping the only relevant root: their topline."""
    topline = F.struct(
        F.col("topline_id").alias("id"), F.col("generation").alias("distance")
    )
    known_roots = F.when(F.col("topline_id").isNotNull(), F.array(topline)).otherwise(
        F.array()
    )
    return labelled.select(*ACCOUNT_KEY_COLUMNS, known_roots.alias("known_roots"))
