"""Epoch-based timestamp arithmetic, so results do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. An interval would shift with daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
