"""Reports on account changes across campaigns.

Every window is partitioned by account or sponsor and applied after aggregation, so no window
partition has more rows than the calendar.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.functions.amounts import cast_to_total_type, total
from branchwise.functions.campaigns import Campaigns, campaign_year, in_campaigns
from branchwise.inputs import Inputs
from branchwise.operators.calendar import match_campaigns, match_within_accounts
from branchwise.operators.roster import list_campaign_codes
from branchwise.scratch import new_scratch_path
from branchwise.sources.buckets import BucketedRoster
from branchwise.sources.tables import Table

_COMPARED_COLUMNS = ("sponsor_id", "status", "qv")


def campaign_match(
    spark: SparkSession, data_dir: str, *, offset: int = -1
) -> DataFrame:
    """Compare each account's sponsor, status and volume with its values ``offset`` periods away."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.accounts(*_COMPARED_COLUMNS)
    return _select_comparison_columns(
        match_campaigns(accounts, inputs.calendar, offset, _COMPARED_COLUMNS)
    )


def stored_campaign_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    campaigns: Campaigns = None,
    offset: int = -1,
    buckets: int | None = None,
    skip_load: bool = False,
) -> DataFrame:
    """Load campaigns into a roster bucketed by id and match them against stored periods.

    Equivalent to ``campaign_match`` for the selected campaigns, but the comparison period may come
    from an earlier load, and matching needs no shuffle. With ``skip_load``, only matching runs.
    """
    inputs = Inputs(spark, data_dir)
    campaign_filter = in_campaigns(campaigns)
    base_dir = output_dir or new_scratch_path(spark, "history")
    bucketed_roster = BucketedRoster(spark, f"{base_dir}/bucketed_roster", buckets)
    if not skip_load:
        bucketed_roster.load(inputs.table("accounts").filter(campaign_filter))
    calendar = inputs.calendar
    campaign_pairs = calendar.shift(
        calendar.periods.filter(campaign_filter), "other", offset
    )
    read_filter = campaign_filter | in_campaigns(
        campaign_pairs.agg(F.collect_set("other")).first()[0]
    )
    matches = match_within_accounts(
        bucketed_roster.read().filter(read_filter), calendar, offset, _COMPARED_COLUMNS
    )
    return _select_comparison_columns(matches.filter(campaign_filter))


def _select_comparison_columns(matches: DataFrame) -> DataFrame:
    return matches.select(
        *ACCOUNT_KEY_COLUMNS,
        "other_campaign",
        "matched",
        *(prefix + name for name in _COMPARED_COLUMNS for prefix in ("", "other_")),
        (F.col("qv") - F.col("other_qv")).alias("qv_change"),
    )


def badge_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count badge title transitions between campaigns, including accounts that join or leave.

    Only pairs of consecutive campaigns that both have accounts are compared.
    """
    inputs = Inputs(spark, data_dir)
    calendar = inputs.calendar
    accounts = inputs.accounts("badge_title")
    roster_campaigns = list_campaign_codes(inputs.table("accounts"))
    badge = F.struct("badge_title")
    current_badges = (
        calendar.shift(accounts, "previous_campaign", -1)
        .filter(F.col("previous_campaign").isin(roster_campaigns))
        .select(*ACCOUNT_KEY_COLUMNS, badge.alias("later"))
    )
    previous_badges = (
        calendar.shift(accounts, "next_campaign", 1)
        .filter(F.col("next_campaign").isin(roster_campaigns))
        .select(F.col("next_campaign").alias("campaign"), "id", badge.alias("earlier"))
    )
    movement = (
        F.when(F.col("earlier").isNull(), "joined")
        .when(F.col("later").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        current_badges.join(previous_badges, ACCOUNT_KEY_COLUMNS, "full")
        .groupBy(
            "campaign",
            movement.alias("movement"),
            F.col("earlier.badge_title").alias("from_badge"),
            F.col("later.badge_title").alias("to_badge"),
        )
        .agg(F.count("*").alias("account_count"))
    )


def sponsor_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return each account's sponsor history (SCD Type 2), one row per validity interval.

    An interval ends when the sponsor changes, the account is absent, or the calendar has a gap.
    """
    output_dir = output_dir or new_scratch_path(spark, "sponsor-history")
    inputs = Inputs(spark, data_dir)
    ordinal = F.col("campaign_id")
    valid_accounts = inputs.calendar.known(inputs.table("accounts").filter(has_key()))
    latest_ordinal = valid_accounts.agg(F.max(ordinal)).scalar()

    account_window = Window.partitionBy("id").orderBy(ordinal)
    is_consecutive = F.lag(ordinal).over(account_window) == ordinal - 1
    same_sponsor = (
        F.lag("sponsor_id").over(account_window).eqNullSafe(F.col("sponsor_id"))
    )
    intervals = (
        inputs.calendar.known(inputs.accounts("sponsor_id"))
        .withColumn(
            "opens_spell", F.when(is_consecutive & same_sponsor, 0).otherwise(1)
        )
        .withColumn(
            "spell_number", F.sum("opens_spell").over(account_window).cast("int")
        )
        .groupBy("id", "spell_number", "sponsor_id")
        .agg(
            F.min_by("campaign", ordinal).alias("from_campaign"),
            F.max_by("campaign", ordinal).alias("to_campaign"),
            F.count("*").cast("int").alias("campaign_count"),
            F.max(ordinal).alias("last_ordinal"),
        )
        .withColumn("is_current", F.col("last_ordinal") == latest_ordinal)
        .drop("last_ordinal")
    )
    table = Table(spark, f"{output_dir}/sponsor_history", intervals.schema)
    table.replace(intervals)
    return table.read()


def recruit_counts(
    spark: SparkSession, data_dir: str, *, retention_periods: int = 3
) -> DataFrame:
    """Count new and retained recruits per sponsor and campaign.

    An account counts as recruited in its first campaign, unless that is the earliest in the data.
    ``retained`` is null if there is no roster for the campaign ``retention_periods`` later.
    """
    inputs = Inputs(spark, data_dir)
    calendar = inputs.calendar
    roster_campaigns = list_campaign_codes(calendar.known(inputs.table("accounts")))
    first_ordinal = F.first("campaign_id").over(
        Window.partitionBy("id").orderBy("campaign")
    )
    recruits = (
        calendar.known(inputs.accounts("sponsor_id", "qv"))
        .withColumn("periods_in", F.col("campaign_id") - first_ordinal)
        .groupBy("id")
        .agg(
            F.min("campaign").alias("campaign"),
            F.min_by("sponsor_id", "campaign").alias("sponsor_id"),
            F.min_by("qv", "campaign").alias("qv"),
            F.bool_or(F.col("periods_in") == retention_periods).alias("stayed"),
        )
        .filter(F.col("campaign").isin(roster_campaigns[1:]))
    )
    counts = recruits.groupBy("campaign", "sponsor_id").agg(
        F.count("*").alias("recruits"),
        total("qv").alias("first_qv"),
        F.count_if("stayed").alias("stayed"),
    )
    cumulative_window = Window.partitionBy("sponsor_id").orderBy("campaign")
    return calendar.shift(counts, "later_campaign", retention_periods).select(
        "campaign",
        "sponsor_id",
        "recruits",
        "first_qv",
        F.when(F.col("later_campaign").isin(roster_campaigns), F.col("stayed")).alias(
            "retained"
        ),
        F.sum("recruits").over(cumulative_window).alias("recruits_to_date"),
    )


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign, rolling three-period and year-to-date direct sales per account key.

    Cancelled periods and periods without sales still count towards the three-period window.
    """
    inputs = Inputs(spark, data_dir)
    totals = (
        inputs.sales()
        .filter(F.col("account_key").isNotNull())
        .groupBy("account_key", "campaign")
        .agg(total("qv_dtc").alias("qv_dtc"))
    )
    rolling_window = (
        Window.partitionBy("account_key").orderBy("campaign_id").rangeBetween(-2, 0)
    )
    ytd_window = Window.partitionBy(
        "account_key", campaign_year(F.col("campaign"))
    ).orderBy("campaign")
    return inputs.calendar.known(totals).select(
        *totals.columns,
        cast_to_total_type(F.sum("qv_dtc").over(rolling_window)).alias(
            "last_three_qv_dtc"
        ),
        cast_to_total_type(F.sum("qv_dtc").over(ytd_window)).alias(
            "year_to_date_qv_dtc"
        ),
    )
