"""Calendar days in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day_number(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(_day_number(time))


def utc_week(time: Column) -> Column:
    """The Monday on which a timestamp's week begins in UTC."""
    day = _day_number(time)
    # Day 0 is a Thursday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
