"""Date key expressions. Publication dates are ``yyyymmdd`` integers and are not necessarily valid dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    trunc,
    unix_micros,
    when,
)

_MICROS_PER_DAY = 86_400_000_000


def month_of(publish_date: Column) -> Column:
    """Extract ``yyyymm`` from a ``yyyymmdd`` integer."""
    return (publish_date / 100).cast("int")


def year_of(publish_date: Column) -> Column:
    """Extract ``yyyy`` from a ``yyyymmdd`` integer."""
    return (publish_date / 10000).cast("int")


def next_month(month: Column) -> Column:
    """Return the calendar month after ``yyyymm``."""
    return when(month % 100 == 12, month + 89).otherwise(month + 1)


def is_calendar_date(publish_date: Column) -> Column:
    """Return true if the integer is a valid eight-digit ``yyyymmdd`` date."""
    iso_date = regexp_replace(
        publish_date.cast("string"), r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
    )
    return (
        publish_date.between(10000101, 99991231) & iso_date.try_cast("date").isNotNull()
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")
