"""Helpers for dates and timezone-naive timestamps. None of them depends on the session time zone.

Filters compare the unmodified column with a literal, so that they are pushed down to the Parquet scan.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column


def timestamp(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at the start of that day."""
    return as_column(day).cast("timestamp_ntz")


def is_on_day(ts: ColumnOrName, day: date) -> Column:
    """Return whether a timestamp falls on the given day."""
    ts = as_column(ts)
    return (ts >= timestamp(day)) & (ts < timestamp(day + timedelta(days=1)))


def is_after_day(ts: ColumnOrName, day: date) -> Column:
    """Return whether a date or timestamp falls on a later calendar day than ``day``."""
    return as_column(ts) >= date_literal(day + timedelta(days=1))


def is_recent(ts: ColumnOrName, days: int, as_of: date) -> Column:
    """Return whether a date or timestamp is under ``days`` calendar days old. Future values count as recent."""
    return is_after_day(ts, as_of - timedelta(days=days))


def age_in_days(day: ColumnOrName, as_of: date) -> Column:
    """Return the number of days from ``day`` to ``as_of``, negative if ``day`` is later."""
    return F.datediff(date_literal(as_of), day)


def start_of_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(F.to_date(ts), "month")


def to_local_date(utc_ts: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to its calendar date in the given time zone."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts))
