"""Rank sales legs for a compliance review.

A leg is a direct recruit of a topline together with its downline. Each fraud signal is counted
over the leg's roster rows and converted to a z-score against the count expected from the rate
across all legs. A small leg therefore needs a much higher rate to stand out.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.campaigns import Campaigns, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.changes import CORRECTION
from branchwise.operators.joins import lookup, semi_join
from branchwise.operators.ordered import with_rank
from branchwise.operators.sales import SALES_KEY
from branchwise.operators.toplines import with_leg
from branchwise.scratch import pin_and_measure, spool

FRAUD_SIGNALS = ("stacked", "sham", "returned", "shuffled")


def suspicious_branches(
    spark: SparkSession, data_dir: str, *, campaigns: Campaigns = None
) -> DataFrame:
    """Rank legs by four fraud signals, over all known campaigns or the selected ones.

    ``n`` counts a leg's members once per campaign, so it includes former members. Of these:

    * ``stacked`` sponsor exactly one account, as in a chain built to add levels;
    * ``sham`` have no sales key, or one with no purchases;
    * ``returned`` made a purchase in that campaign that was reversed by a return;
    * ``shuffled`` have a correction in the change feed that assigns a different sponsor.

    ``score`` sums the four z-scores, each floored at 0; ``place`` ranks legs by descending score.
    """
    inputs = Inputs(spark, data_dir)
    roster = inputs.roster("sponsor_id", "account_key", where=in_campaigns(campaigns))
    accounts = spool(inputs.calendar.known(with_leg(roster)))
    signal_counts = (
        _with_fraud_signals(accounts, inputs)
        .groupBy("topline_id", "leg_id")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(signal).alias(signal) for signal in FRAUD_SIGNALS)
        )
    )
    legs, base_rates = pin_and_measure(
        signal_counts,
        F.array(*(F.sum(signal) / F.sum("n") for signal in FRAUD_SIGNALS)),
    )
    scored = legs.withColumn(
        "score", reduce(add, map(_z_score, FRAUD_SIGNALS, base_rates))
    )
    return with_rank(scored, [], [F.desc("score"), "topline_id", "leg_id"], "place")


def _with_fraud_signals(accounts: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the accounts that belong to a leg, with a boolean column for each fraud signal."""
    recruits_by_sponsor = accounts.groupBy("campaign", F.col("sponsor_id").alias("id"))
    purchases = inputs.table("account_orders").filter("qv > 0")
    reversed_ids = inputs.table("order_returns").selectExpr(
        "reversed_order_id AS order_id"
    )
    reversed_purchases = semi_join(purchases, reversed_ids, ["order_id"])
    # Wrap in a struct so that min, max and comparisons treat a null sponsor as a value.
    sponsor = F.struct("sponsor_id")
    corrections = (
        inputs.table("account_changes")
        .filter(F.col("op") == CORRECTION)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
    )
    lookups = [
        (
            ACCOUNT_KEY_COLUMNS,
            recruits_by_sponsor.agg((F.count("*") == 1).alias("stacked")),
        ),
        (
            ACCOUNT_KEY_COLUMNS,
            corrections.agg(
                F.min(sponsor).alias("lowest"), F.max(sponsor).alias("highest")
            ),
        ),
        (
            ["account_key"],
            purchases.selectExpr("account_key", "true AS buys").distinct(),
        ),
        (
            SALES_KEY,
            reversed_purchases.selectExpr(*SALES_KEY, "true AS returned").distinct(),
        ),
    ]
    members = accounts.filter(F.col("leg_id").isNotNull())
    for join_keys, lookup_df in lookups:
        members = lookup(members, lookup_df, join_keys)
    sponsor_changed = (F.col("lowest") != sponsor) | (F.col("highest") != sponsor)
    return members.withColumns({"sham": F.isnull("buys"), "shuffled": sponsor_changed})


def _z_score(sign: str, usual_share: float | None) -> Column:
    """Return the signal count's z-score, floored at 0. A base rate of 0 or 1 yields 0."""
    expected = F.col("n") * (usual_share or 0.0)
    standard_error = F.sqrt(expected * (1 - (usual_share or 0.0)))
    return F.greatest(F.try_divide(F.col(sign) - expected, standard_error), F.lit(0.0))
