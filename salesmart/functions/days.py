"""Calendar keys and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    lit,
    month,
    quarter,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekofyear,
    year,
)

from salesmart.functions.columns import ColumnOrName, as_column

# First and last day of the date dimension.
CALENDAR_START_DATE = date(2015, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 30)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def parse_utc_timestamp(moment: str | datetime) -> datetime:
    """Convert an ISO string such as '2024-07-01', or a datetime, to an aware datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def in_calendar(day: ColumnOrName) -> Column:
    """Return whether the date is within the date dimension's range, or null if the date is null."""
    return as_column(day).between(CALENDAR_START_DATE, CALENDAR_END_DATE)


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: ColumnOrName) -> Column:
    """Return the year and month as a yyyyMM integer."""
    return year(day) * 100 + month(day)


def quarter_key(day: ColumnOrName) -> Column:
    """Return the year and quarter as an integer, e.g. 20243."""
    return year(day) * 10 + quarter(day)


def week_key(day: ColumnOrName) -> Column:
    """Return the ISO year and week as an integer, e.g. 202053 for 2021-01-01."""
    return (extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)).cast("long")


def to_utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def add_hours(moment: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(moment) + hours * _MICROS_PER_HOUR)


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours from `start` to a later `end`."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(_MICROS_PER_HOUR)
    )
