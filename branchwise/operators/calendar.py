"""Campaign calendar lookups and period arithmetic.

A campaign code such as 201826 is a label and does not support arithmetic. The calendar maps each
code to an ordinal, ``campaign_id``, and all arithmetic is done on ordinals. A cancelled campaign
leaves a gap in the ordinals, which counts as a period and is never skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.errors import CalendarError

# Calendars with up to this many periods are broadcast to avoid a shuffle.
MAX_BROADCAST_PERIODS = 100_000


class Calendar:
    """Lookups in a table of ``campaign`` codes and ``campaign_id`` ordinals.

    Duplicate codes or ordinals are rejected, so lookups never change the row count. An unmatched
    lookup returns null or, with ``strict``, raises :class:`CalendarError`.
    """

    def __init__(self, periods: DataFrame) -> None:
        n_periods, n_codes, n_ordinals = periods.agg(
            F.count("*"), F.count_distinct("campaign"), F.count_distinct("campaign_id")
        ).first()
        if not n_periods == n_codes == n_ordinals:
            raise CalendarError(
                f"{n_periods} periods have {n_codes} codes and {n_ordinals} ordinals"
            )
        self.periods = periods
        self._is_small = n_periods <= MAX_BROADCAST_PERIODS

    def with_ordinal(
        self,
        df: DataFrame,
        output_col: str = "campaign_id",
        campaign: str = "campaign",
        strict: bool = False,
    ) -> DataFrame:
        """Add the ordinal of each row's campaign code."""
        return self._translate(
            df, F.col(campaign), "campaign", "campaign_id", output_col, strict
        )

    def with_code(
        self,
        df: DataFrame,
        output_col: str,
        offset: Column | int = 0,
        ordinal: str = "campaign_id",
        strict: bool = False,
    ) -> DataFrame:
        """Add the code of the campaign ``offset`` periods after each row's ordinal."""
        target_ordinal = F.try_add(F.col(ordinal), F.lit(offset))
        return self._translate(
            df, target_ordinal, "campaign_id", "campaign", output_col, strict
        )

    def shift(
        self,
        df: DataFrame,
        output_col: str,
        offset: Column | int,
        campaign: str = "campaign",
        strict: bool = False,
    ) -> DataFrame:
        """Add the code of the campaign ``offset`` periods after each row's campaign."""
        with_ordinals = self.with_ordinal(df, "_origin", campaign, strict)
        return self.with_code(
            with_ordinals, output_col, offset, "_origin", strict
        ).drop("_origin")

    def known(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose campaign is in the calendar, and add its ``campaign_id``."""
        return self.with_ordinal(df).filter(F.col("campaign_id").isNotNull())

    def ordinal_of(self, campaign: int) -> int | None:
        """Return the ordinal of a campaign code, or None if it is not in the calendar."""
        period = self.periods.filter(F.col("campaign") == campaign).first()
        return period.campaign_id if period else None

    def code_of(self, ordinal: int, offset: int = 0) -> int | None:
        """Return the code of the campaign ``offset`` periods after ``ordinal``, if there is one."""
        period = self.periods.filter(F.col("campaign_id") == ordinal + offset).first()
        return period.campaign if period else None

    def days(self) -> DataFrame:
        """Return one row per ``day`` in a campaign, assigning overlaps to the earliest campaign.

        This lets callers use an equi-join on the day instead of a range join.
        """
        return (
            self.periods.filter(F.col("starts_on") <= F.col("ends_on"))
            .withColumn("day", F.explode(F.sequence("starts_on", "ends_on")))
            .groupBy("day")
            .agg(
                F.min_by("campaign", "campaign_id").alias("campaign"),
                F.min("campaign_id").alias("campaign_id"),
            )
        )

    def _translate(
        self,
        df: DataFrame,
        key: Column,
        source: str,
        target: str,
        output_col: str,
        strict: bool,
    ) -> DataFrame:
        mapping = self.periods.select(
            F.col(source).alias("_period"), F.col(target).alias(output_col)
        )
        mapping = F.broadcast(mapping) if self._is_small else mapping
        joined = df.join(mapping, key == F.col("_period"), "left").drop("_period")
        if strict and (
            unmatched := joined.filter(F.col(output_col).isNull()).select(key).first()
        ):
            raise CalendarError(
                f"the calendar has no period with {source} {unmatched[0]}"
            )
        return joined


def match_campaigns(
    accounts: DataFrame, calendar: Calendar, offset: int, columns: Sequence[str]
) -> DataFrame:
    """Self-join each account to its ``columns`` from the campaign ``offset`` periods away.

    Adds ``other_campaign``, whether the account is ``matched`` there, and ``other_<column>``.
    """
    other = accounts.select(
        F.col("campaign").alias("other_campaign"),
        "id",
        F.lit(True).alias("matched"),
        *(F.col(name).alias(f"other_{name}") for name in columns),
    )
    return (
        calendar.shift(accounts, "other_campaign", offset)
        .join(other, ["other_campaign", "id"], "left")
        .withColumn("matched", F.col("matched").isNotNull())
    )


def match_within_accounts(
    accounts: DataFrame, calendar: Calendar, offset: int, columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`match_campaigns` in one scan, with no shuffle, for input partitioned by id.

    A join on campaign and id would trigger a shuffle. Instead, this uses a window over each
    account's campaigns to find the row whose ordinal is ``offset`` away.
    """
    with_ordinals = calendar.with_ordinal(accounts, "_at")
    shifted = calendar.with_code(with_ordinals, "other_campaign", offset, "_at")
    window = Window.partitionBy("id").orderBy("_at").rangeBetween(offset, offset)
    paired = shifted.withColumn(
        "_other", F.first(F.struct("campaign", *columns)).over(window)
    )
    is_matched = F.col("_other.campaign") == F.col("other_campaign")
    other_cols = {
        f"other_{name}": F.when(is_matched, F.col("_other")[name]) for name in columns
    }
    return paired.withColumns(
        {"matched": is_matched.eqNullSafe(True), **other_cols}
    ).drop("_at", "_other")
