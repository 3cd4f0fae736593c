"""Reconcile the working roster with the official roster and sales, and resolve account identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS
from branchwise.functions.amounts import total
from branchwise.functions.campaigns import in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.components import find_connected_components
from branchwise.operators.generations import assign_generations
from branchwise.operators.joins import lookup
from branchwise.operators.roster import list_campaign_codes
from branchwise.operators.sales import SALES_KEY
from branchwise.operators.toplines import assign_toplines
from branchwise.scratch import spool
from branchwise.session import run_concurrently


def official_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that differ between the two rosters, for campaigns present in both."""
    inputs = Inputs(spark, data_dir)
    working_codes, official_codes = run_concurrently(
        spark,
        lambda: list_campaign_codes(inputs.table("accounts")),
        lambda: list_campaign_codes(inputs.table("official_accounts")),
    )
    campaign_filter = in_campaigns(set(working_codes) & set(official_codes))
    sponsor_struct = F.struct("sponsor_id")
    working = inputs.accounts("sponsor_id", where=campaign_filter).select(
        *ACCOUNT_KEY_COLUMNS, sponsor_struct.alias("working")
    )
    official = inputs.official_accounts(where=campaign_filter).select(
        *ACCOUNT_KEY_COLUMNS, sponsor_struct.alias("official")
    )
    working_sponsor = F.col("working.sponsor_id")
    official_sponsor = F.col("official.sponsor_id")
    finding = (
        F.when(F.col("official").isNull(), "only_working")
        .when(F.col("working").isNull(), "only_official")
        .when(~working_sponsor.eqNullSafe(official_sponsor), "sponsor_differs")
    )
    return (
        working.join(official, ACCOUNT_KEY_COLUMNS, "full")
        .select(
            *ACCOUNT_KEY_COLUMNS,
            finding.alias("finding"),
            working_sponsor.alias("working_sponsor_id"),
            official_sponsor.alias("official_sponsor_id"),
        )
        .filter(F.col("finding").isNotNull())
    )


def generation_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts present in both rosters by campaign, branch generation and official generation."""
    inputs = Inputs(spark, data_dir)
    working, official = run_concurrently(
        spark,
        lambda: assign_toplines(inputs.roster("sponsor_id")),
        lambda: assign_generations(inputs.register()),
    )
    return (
        working.join(
            official.select(
                *ACCOUNT_KEY_COLUMNS, F.col("generation").alias("official_generation")
            ),
            ACCOUNT_KEY_COLUMNS,
        )
        .groupBy("campaign", "generation", "official_generation")
        .agg(F.count("*").alias("account_count"))
    )


def sales_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched or duplicate join keys that would drop or fan out rows in the sales report."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.accounts("account_key", "qv")
    sales = inputs.sales()
    finding = (
        F.when(F.col("account_count") == 0, "no_account")
        .when(F.col("sales_rows") == 0, "no_sales")
        .when(F.col("account_count") > 1, "shared_key")
        .when(F.col("sales_rows") > 1, "several_sales")
    )
    return (
        accounts.unionByName(sales, allowMissingColumns=True)
        .dropna(subset=SALES_KEY)
        .groupBy(*SALES_KEY)
        .agg(
            F.count("id").alias("account_count"),
            F.count_if(F.col("id").isNull()).alias("sales_rows"),
            total("qv").alias("qv"),
            total("qv_dtc").alias("qv_dtc"),
        )
        .select(
            *SALES_KEY,
            finding.alias("finding"),
            "account_count",
            "sales_rows",
            "qv",
            "qv_dtc",
        )
        .filter(F.col("finding").isNotNull())
    )


def account_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account ids that have ever shared a sales key, directly or transitively.

    Each id is linked only to the minimum id for its key, so the edge count grows linearly rather
    than quadratically with the number of ids sharing a key.
    """
    accounts = Inputs(spark, data_dir).accounts("account_key")
    id_key_pairs = spool(accounts.select("id", "account_key").distinct())
    min_id_by_key = (
        id_key_pairs.dropna()
        .groupBy("account_key")
        .agg(F.min("id").alias("first_holder"))
    )
    edges = lookup(id_key_pairs, min_id_by_key, ["account_key"], "inner").select(
        "id", "first_holder"
    )

    # All ids sharing a key are in the same group, so assign the key to its minimum id to count it once.
    assigned_keys = min_id_by_key.select(
        F.col("first_holder").alias("id"), "account_key"
    )
    members = (
        id_key_pairs.select("id")
        .unionByName(assigned_keys, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count("account_key").alias("first_held"))
        .join(find_connected_components(edges), "id", "left")
        .withColumn("group_id", F.coalesce("group_id", "id"))
    )
    group_counts = members.groupBy("group_id").agg(
        F.count("*").alias("id_count"), F.sum("first_held").alias("key_count")
    )
    return lookup(members, group_counts, ["group_id"]).select(
        "id", "group_id", "id_count", "key_count"
    )
