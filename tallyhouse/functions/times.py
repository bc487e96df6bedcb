"""Date and time arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``timestamp_diff`` and datetime literals all apply a time zone conversion,
which shifts values that fall in a DST gap. These helpers are independent of the time zone.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    hour,
    last_day,
    lit,
    make_dt_interval,
    month,
    substring_index,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365


def as_datetime(value: date) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def moment(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(value: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00."""
    return seconds_between(moment(date(1970, 1, 1)), value)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a timestamp."""
    return moment(date(1970, 1, 1)) + seconds * expr("INTERVAL 1 SECOND")


def duration_days(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour days, floored: a duration of minus two hours gives -1."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def days_since(value: Column, as_of: date) -> Column:
    """Return the number of calendar days from ``value`` to ``as_of``."""
    return datediff(lit(as_of), day_of(value)).cast("bigint")


def whole_years_since(value: Column, as_of: date) -> Column:
    """Return the number of completed 365-day years, without adjusting for leap days."""
    return (days_since(value, as_of) / DAYS_PER_YEAR).cast("bigint")


def day_of(value: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(value) if isinstance(value, str) else value).cast("date")


def ceil_to_day(value: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add(day_of(value - expr("INTERVAL 1 MICROSECOND")), 1)


def hour_start(value: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(value).cast("timestamp_ntz") + make_dt_interval(hours=hour(value))


def month_start(value: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(value), "month")


def ceil_to_month(value: Column) -> Column:
    """Return the earliest month start on or after the date."""
    return date_add(last_day(date_sub(value, 1)), 1)


def month_label(value: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(value.cast("string"), "-", 2)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
