"""Official generations, counted from the company's top accounts, and headcounts per generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import zero_if_null
from branchwise.operators.climb import Fold, climb, get_sponsors
from branchwise.operators.joins import join_on_sponsor
from branchwise.operators.roster import current_rows, require_unique_keys
from branchwise.rules import COMPANY_IDS, NO_SPONSOR_ID
from branchwise.scratch import materialize


def assign_generations(
    roster: DataFrame,
    company_ids: Sequence[int] = COMPANY_IDS,
    validate: bool = True,
    sponsors: DataFrame | None = None,
) -> DataFrame:
    """Add the official ``generation`` to every account.

    Company accounts are generation 0. Their recruits and all unsponsored accounts are 1, whether or
    not the company account has a row. Other accounts get their sponsor's generation plus one, or
    null if their chain hits a missing sponsor or a cycle before reaching such an account. Unlike in
    branch generations, the other house accounts count as ordinary levels.

    ``validate`` and ``sponsors`` are as for :class:`~branchwise.operators.toplines.Toplines`.
    """
    if validate:
        require_unique_keys(roster)
    sponsor_id = F.coalesce("sponsor_id", F.lit(NO_SPONSOR_ID))
    is_first_generation = sponsor_id.isin(NO_SPONSOR_ID, *company_ids)
    fixed_generation = F.when(F.col("id").isin(*company_ids), 0).when(
        is_first_generation, 1
    )

    # Truncate each chain at the first account with a fixed generation, regardless of its sponsor.
    next_sponsor_id = F.when(fixed_generation.isNull(), F.col("sponsor_id"))
    sponsors = get_sponsors(roster) if sponsors is None else sponsors
    edges = sponsors.select(
        *ACCOUNT_KEY_COLUMNS,
        next_sponsor_id.alias("sponsor_id"),
        fixed_generation.alias("fixed")
    )
    generation_fold = Fold(F.col("fixed"), lambda _, upper, steps: upper + steps)
    traversed = climb(edges, {"sponsor_generation": generation_fold})
    return (
        join_on_sponsor(
            current_rows(roster),
            traversed.select(*ACCOUNT_KEY_COLUMNS, "sponsor_generation"),
        )
        .withColumn(
            "generation", F.coalesce(fixed_generation, F.col("sponsor_generation") + 1)
        )
        .drop("sponsor_generation")
    )


def generation_counts(accounts: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Return the ``account_count`` of each ``(campaign, generation)`` in ``pairs``, zero if empty.

    By default every campaign is listed from generation 1 to its maximum generation plus one.
    """
    group_key = ["campaign", "generation"]
    counts = accounts.groupBy(*group_key).agg(F.count("*").alias("account_count"))
    if pairs is None:
        counts = materialize(counts)
        max_generations = counts.groupBy("campaign").agg(
            zero_if_null(F.max("generation")).alias("deepest")
        )
        generations = F.explode(F.sequence(F.lit(1), F.col("deepest") + 1))
        pairs = max_generations.select("campaign", generations.alias("generation"))
    return pairs.join(counts, group_key, "left").withColumn(
        "account_count", zero_if_null("account_count")
    )
