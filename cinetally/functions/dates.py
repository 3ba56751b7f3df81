"""Calendar dates in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(timestamp: str) -> Column:
    """The date of a timestamp column in UTC; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / DAY_MICROS).cast("int"))


def utc_month(timestamp: str) -> Column:
    """The first day of the timestamp's calendar month in UTC; NULL stays NULL."""
    return F.trunc(utc_day(timestamp), "month")
