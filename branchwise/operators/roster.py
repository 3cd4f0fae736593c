"""Deduplicate a raw roster, which may contain late-arriving corrections, to one row per account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from branchwise.errors import RosterError
from branchwise.functions.accounts import ACCOUNT_KEY_COLUMNS, has_key
from branchwise.functions.campaigns import Campaigns
from branchwise.operators.joins import lookup, semi_join
from branchwise.scratch import materialize, spool


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the limit map-side, so each task shuffles at most one row per key, however
    many rows the key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def current_rows(roster: DataFrame) -> DataFrame:
    """Return the latest row (highest ``row_id``) for each non-null key, dropping ``row_id``.

    A roster without ``row_id`` is assumed to be deduplicated already.
    """
    if "row_id" not in roster.columns:
        return roster
    valid_rows = roster.filter(has_key())
    if latest_aggs := _latest_value_aggregates(roster):
        return valid_rows.groupBy(*ACCOUNT_KEY_COLUMNS).agg(*latest_aggs)
    # Putting id first lets the sort resolve most comparisons on its first column.
    return first_per_key(valid_rows, ["id", "campaign"], [F.desc("row_id")]).drop(
        "row_id"
    )


def require_unique_keys(roster: DataFrame) -> None:
    """Raise on a null or duplicate key, unless the roster has a ``row_id`` to deduplicate by."""
    if "row_id" in roster.columns:
        return
    if (
        invalid_key := roster.groupBy(*ACCOUNT_KEY_COLUMNS)
        .count()
        .filter(~has_key() | (F.col("count") > 1))
        .first()
    ):
        raise RosterError(
            f"{invalid_key['count']} rows have campaign {invalid_key.campaign} and id {invalid_key.id}; "
            "a roster without row_id needs unique, non-null keys"
        )


def get_current_sponsors(roster: DataFrame) -> DataFrame:
    """Return the current rows of accounts that any row, even a superseded one, has as sponsor."""
    if "row_id" in roster.columns and (latest_aggs := _latest_value_aggregates(roster)):
        return (
            _aggregate_by_key(roster, *latest_aggs)
            .filter(has_key() & F.col("_named"))
            .drop("_named")
        )
    sponsor_keys = roster.select("campaign", F.col("sponsor_id").alias("id"))
    return current_rows(semi_join(roster, sponsor_keys, ACCOUNT_KEY_COLUMNS))


class RosterSummary:
    """A raw roster's ``sponsors`` and ``campaigns``, computed in one column-pruned scan."""

    def __init__(self, roster: DataFrame) -> None:
        key_summaries = _aggregate_by_key(
            project_roster(roster, "sponsor_id"),
            F.max_by("sponsor_id", "row_id").alias("sponsor_id"),
            F.when(F.min("row_id") < F.max("row_id"), F.max("row_id")).alias(
                "last_row_id"
            ),
        )
        observation = Observation()
        campaign_codes = F.collect_set(F.struct("campaign")).alias("codes")
        is_corrected = F.col("last_row_id").isNotNull()
        sponsors_or_corrected = materialize(
            key_summaries.observe(observation, campaign_codes).filter(
                has_key() & (F.col("_named") | is_corrected)
            )
        )
        self._roster = roster
        self._corrected = sponsors_or_corrected.filter(is_corrected).select(
            *ACCOUNT_KEY_COLUMNS, "last_row_id"
        )
        self.sponsors = sponsors_or_corrected.filter("_named").select(
            *ACCOUNT_KEY_COLUMNS, "sponsor_id"
        )
        self.campaigns: list[int | None] = [
            code for (code,) in observation.get["codes"]
        ]

    def set_aside_rows(self) -> DataFrame:
        """Return the excluded rows with their ``reason``: ``null_key`` or ``superseded``."""
        is_superseded = F.col("row_id") < F.col("last_row_id")
        reason = F.when(~has_key(), "null_key").when(is_superseded, "superseded")
        return (
            lookup(self._roster, spool(self._corrected), ACCOUNT_KEY_COLUMNS)
            .select(*self._roster.columns, reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
        )


def project_roster(roster: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the roster's key, its ``row_id`` if present, and the given columns."""
    return roster.select(
        *(name for name in ("row_id", *ACCOUNT_KEY_COLUMNS) if name in roster.columns),
        *columns,
    )


def list_campaign_codes(roster: DataFrame) -> list[int]:
    """Return the sorted codes (one per period) of campaigns with at least one account."""
    codes = roster.filter(has_key()).select("campaign").distinct()
    return sorted(code for (code,) in codes.collect())


def resolve_campaigns_to_replace(
    roster: DataFrame, campaigns: Campaigns
) -> list[int | None]:
    """Return the requested campaign codes, defaulting to those in the roster.

    The default preserves stored history for campaigns that the roster does not contain.
    """
    if campaigns is None:
        return [code for (code,) in roster.select("campaign").distinct().collect()]
    return [campaigns] if isinstance(campaigns, int) else list(campaigns)


def _aggregate_by_key(roster: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each key's own rows together with the rows that reference it as sponsor.

    The referencing rows are given a null ``row_id``.
    """
    account_entry = F.struct(F.col("id").cast("long").alias("id"), "row_id")
    sponsor_entry = F.struct(
        F.col("sponsor_id").cast("long").alias("id"), F.lit(None).alias("row_id")
    )
    exploded = roster.select(
        *roster.drop("id", "row_id").columns,
        F.inline(F.array(account_entry, sponsor_entry)),
    )
    is_existing_sponsor = F.count("row_id").between(1, F.count("*") - 1)
    return exploded.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        *aggregates, is_existing_sponsor.alias("_named")
    )


def _latest_value_aggregates(roster: DataFrame) -> list[Column] | None:
    """Return aggregates for a key's latest values, or ``None`` unless all are fixed-width.

    Only fixed-width types support hash aggregation, which is about twice as fast as sorting.
    """
    value_fields = [
        field
        for field in roster.schema
        if field.name not in ("row_id", *ACCOUNT_KEY_COLUMNS)
    ]
    if not all(
        isinstance(field.dataType, NumericType | BooleanType) for field in value_fields
    ):
        return None
    return [F.max_by(field.name, "row_id").alias(field.name) for field in value_fields]
