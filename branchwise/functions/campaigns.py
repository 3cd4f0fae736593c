"""Filters on ``YYYYCC`` campaign codes. Offsetting a campaign requires the calendar."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# One campaign, several, or None for all.
Campaigns = int | Collection[int] | None


def in_campaigns(campaigns: Campaigns) -> Column:
    """Match rows in ``campaigns``. ``None`` matches every row, even with a null campaign."""
    if campaigns is None:
        return F.lit(True)
    return F.col("campaign").isin(
        [campaigns] if isinstance(campaigns, int) else list(campaigns)
    )


def in_campaign_range(campaign_range: tuple[int, int]) -> Column:
    """Match rows whose campaign code is within the inclusive range."""
    return F.col("campaign").between(*campaign_range)


def campaign_year(campaign: Column) -> Column:
    """Extract the year from a ``YYYYCC`` campaign code."""
    return F.call_function("div", campaign, F.lit(100))
