"""Audit the input tables for duplicate rows, null keys and orphaned records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.errors import RosterError
from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key, is_root
from branchwise.functions.amounts import zero_if_null
from branchwise.inputs import Inputs
from branchwise.operators.joins import join_on_sponsor
from branchwise.scratch import materialize

# Maps each table containing campaign codes to its row count column in the audit output.
_CAMPAIGN_COUNT_COLUMNS = {
    "accounts": "account_rows",
    "official_accounts": "official_rows",
    "account_orders": "order_rows",
    "campaign_sales": "sales_rows",
}


def account_row_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count rows excluded from labelling and invalid sponsor references per roster and campaign.

    Duplicate, null-key, superseded and current rows sum to ``row_count``. In ``strict`` mode, raise
    ``RosterError`` unless every row is current.
    """
    inputs = Inputs(spark, data_dir)
    working_audit = _audit_roster("accounts", inputs.table("accounts"))
    audit = working_audit.unionByName(
        _audit_roster("official_accounts", inputs.table("official_accounts"))
    )
    if strict:
        audit = materialize(audit)
        if violation := audit.filter(
            F.col("row_count") > F.col("current_rows")
        ).first():
            raise RosterError(
                f"{violation.table_name} has null or repeated keys in campaign {violation.campaign}"
            )
    return audit


def _audit_roster(table_name: str, roster: DataFrame) -> DataFrame:
    sponsor = F.col("sponsor_id")
    row_versions = roster.groupBy(*ACCOUNT_KEY_COLUMNS, "row_id", "sponsor_id").agg(
        F.count("*").alias("copies")
    )
    is_partially_null = F.count(sponsor).between(1, F.count("*") - 1)
    key_stats = row_versions.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("loads"),
        F.max_by(sponsor, "row_id").alias("sponsor_id"),
        (is_partially_null | (F.min(sponsor) != F.max(sponsor))).alias("conflict"),
    )
    has_key_flag = has_key().cast("int")
    superseded_count = F.col("loads") - 1
    count_exprs = {
        "row_count": F.col("copies"),
        "repeated_rows": F.col("copies") - F.col("loads"),
        "null_key_rows": (1 - has_key_flag) * F.col("loads"),
        "superseded_rows": has_key_flag * superseded_count,
        "current_rows": has_key_flag,
        "sponsor_conflicts": has_key_flag * F.col("conflict").cast("int"),
        "self_sponsored": has_key_flag * (sponsor == F.col("id")).cast("int"),
    }
    # Pre-aggregate by sponsor so that each sponsor is looked up only once.
    counts_by_sponsor = key_stats.groupBy("campaign", "sponsor_id").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    existing_accounts = roster.select(
        *ACCOUNT_KEY_COLUMNS, F.lit(True).alias("present")
    ).distinct()
    orphan_count = F.when(~is_root() & F.col("present").isNull(), F.col("current_rows"))
    return (
        join_on_sponsor(counts_by_sponsor, existing_accounts.hint("merge"))
        .withColumn("missing_sponsor", orphan_count)
        .groupBy(F.lit(table_name).alias("table_name"), "campaign")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in (*count_exprs, "missing_sponsor")
            )
        )
    )


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calendar lookup coverage and per-table row counts for every campaign code in use."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs.calendar

    def load_campaign_codes(table: str) -> DataFrame:
        df = inputs.sales() if table == "campaign_sales" else inputs.table(table)
        return df.select("campaign", F.lit(table).alias("table_name"))

    campaign_refs = reduce(
        DataFrame.unionByName,
        map(load_campaign_codes, ("campaigns", *_CAMPAIGN_COUNT_COLUMNS)),
    )
    campaign_counts = campaign_refs.groupBy("campaign").agg(
        *(
            F.count_if(F.col("table_name") == table).alias(column)
            for table, column in _CAMPAIGN_COUNT_COLUMNS.items()
        )
    )
    counts_with_ordinal = calendar.with_ordinal(campaign_counts)
    return calendar.with_code(
        calendar.with_code(counts_with_ordinal, "previous", -1), "next", 1
    ).select(
        "campaign",
        "campaign_id",
        F.col("previous").isNotNull().alias("has_previous"),
        F.col("next").isNotNull().alias("has_next"),
        *_CAMPAIGN_COUNT_COLUMNS.values(),
    )
