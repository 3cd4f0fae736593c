"""Exact arithmetic on sales volumes, treating null amounts as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def cast_to_total_type(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all totals, treating null as zero."""
    return zero_if_null(amount).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning zero if there are no non-null values."""
    return cast_to_total_type(F.sum(amount))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null unless ``denominator`` is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
