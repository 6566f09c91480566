"""Date keys and UTC timestamp helpers. Results do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end timestamp for a current SCD2 version.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def date_key(date: Column) -> Column:
    """Format a date as its ``yyyyMMdd`` date dimension key."""
    return F.date_format(date, "yyyyMMdd")


def year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_number(date: Column) -> Column:
    """Return the number of months since January 1970, for month arithmetic and window ranges."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), month_index)


def _micros_to_timestamp_ntz(micros: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_timestamp_ntz(F.unix_micros(timestamp)).cast("date")


def last_day_starting_before(timestamp: Column) -> Column:
    """Return the latest date that starts, at midnight UTC, strictly before the timestamp."""
    return _micros_to_timestamp_ntz(F.unix_micros(timestamp) - 1).cast("date")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC to the second, for clients that cannot represent the year 9999."""
    return F.substring(
        _micros_to_timestamp_ntz(F.unix_micros(timestamp)).cast("string"), 1, 19
    )
