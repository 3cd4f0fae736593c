"""Order activity by account and campaign, used to build the inside sales desk's lists.

Orders are first aggregated by account key and campaign. After that even a heavily skewed key has at
most one row per calendar period, so the window partitions over a key's history are small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from branchwise.functions.amounts import total
from branchwise.operators.calendar import Calendar


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Select ``order_id`` and the given columns, dropping duplicates from redelivered records."""
    return orders.select("order_id", *columns).distinct()


def get_order_activity(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate orders by ``account_key`` and ``campaign``, for campaigns in the calendar."""
    keyed_orders = orders.filter(F.col("account_key").isNotNull())
    return calendar.known(
        deduplicate_orders(keyed_orders, "account_key", "campaign", "qv", "ordered_at")
        .groupBy("account_key", "campaign")
        .agg(
            F.count("*").alias("order_count"),
            total("qv").alias("qv"),
            F.min("ordered_at").alias("first_ordered_at"),
        )
    )


def newcomers(activity: DataFrame) -> DataFrame:
    """Return each account key's activity in the first campaign in which it ordered."""
    measures = ("first_ordered_at", "order_count", "qv")
    return activity.groupBy("account_key").agg(
        F.min("campaign").alias("campaign"),
        *(F.min_by(name, "campaign").alias(name) for name in measures),
    )


def inactives(activity: DataFrame, calendar: Calendar) -> DataFrame:
    """Return keys that miss a campaign after ordering in the previous one, with prior totals."""
    lapsing = activity.withColumn("lapses", _is_inactive_next_period()).filter("lapses")
    return (
        calendar.with_code(lapsing, "missed_campaign", offset=1)
        .filter(F.col("missed_campaign").isNotNull())
        .select(
            F.col("missed_campaign").alias("campaign"),
            "account_key",
            F.col("campaign").alias("previous_campaign"),
            F.col("order_count").alias("previous_orders"),
            F.col("qv").alias("previous_qv"),
        )
    )


def get_campaign_newcomers(
    orders: DataFrame, calendar: Calendar, campaign: int
) -> DataFrame:
    """Return one campaign's :func:`newcomers`, reading only key and campaign of earlier orders."""
    prior_keys = calendar.known(orders.filter(F.col("campaign") < campaign)).select(
        "account_key"
    )
    activity = get_order_activity(
        orders.filter(F.col("campaign") == campaign), calendar
    )
    return newcomers(activity.join(prior_keys.distinct(), "account_key", "left_anti"))


def get_campaign_inactives(
    orders: DataFrame, calendar: Calendar, campaign: int
) -> DataFrame:
    """Return one campaign's :func:`inactives`, reading only that campaign and the previous one."""
    ordinal = calendar.ordinal_of(campaign)
    previous = None if ordinal is None else calendar.code_of(ordinal, -1)
    recent_orders = orders.filter(
        F.col("campaign").isin([] if previous is None else [previous, campaign])
    )
    return inactives(get_order_activity(recent_orders, calendar), calendar).filter(
        F.col("campaign") == campaign
    )


def compute_standings(activity: DataFrame) -> DataFrame:
    """Return each key's ``standing`` per ``campaign_id``: ``new``, ``active`` or ``inactive``.

    A key is marked ``inactive`` only in the first period of each gap in activity.
    """
    is_first = F.col("campaign") == F.min("campaign").over(
        Window.partitionBy("account_key")
    )
    flagged = activity.withColumns(
        {"first": is_first, "lapses": _is_inactive_next_period()}
    )
    current_standing = F.when(F.col("first"), "new").otherwise("active")
    standings = F.array(current_standing, F.when(F.col("lapses"), "inactive"))
    return (
        flagged.select("*", F.posexplode(standings).alias("ahead", "standing"))
        .filter(F.col("standing").isNotNull())
        .withColumn("campaign_id", F.col("campaign_id") + F.col("ahead"))
        .select("account_key", "campaign_id", "standing")
    )


def compute_streaks(activity: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive active periods, with its first ``campaign``.

    ``last_active_campaign`` and ``periods_away`` describe the preceding gap, and are null for a
    key's first streak.
    """
    ordinal = F.col("campaign_id")
    start_columns = ("campaign", "last_active_campaign", "periods_away")
    return (
        activity.withColumns(
            {
                "run": ordinal - F.row_number().over(_account_history_window()),
                "last_active_campaign": F.lag("campaign").over(
                    _account_history_window()
                ),
                "periods_away": ordinal
                - F.lag(ordinal).over(_account_history_window())
                - 1,
            }
        )
        .groupBy("account_key", "run")
        .agg(
            F.min(ordinal).alias("campaign_id"),
            *(F.min_by(name, ordinal).alias(name) for name in start_columns),
            F.count("*").cast("int").alias("streak_length"),
        )
        .drop("run")
    )


def _is_inactive_next_period() -> Column:
    return (
        ~F.lead("campaign_id")
        .over(_account_history_window())
        .eqNullSafe(F.col("campaign_id") + 1)
    )


def _account_history_window() -> WindowSpec:
    return Window.partitionBy("account_key").orderBy("campaign_id")
