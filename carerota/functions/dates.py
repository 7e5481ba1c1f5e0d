"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``dt``."""
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def utc_timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp`` literal for ``dt``, treating a naive datetime as UTC."""
    return F.lit(dt.isoformat(" ") + ("" if dt.tzinfo else "Z")).cast("timestamp")


def month_start(col: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first of the month. Group by this before formatting."""
    return F.trunc(col.cast("date"), "month")


def year_month(col: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.date_format(col.cast("date"), "yyyy-MM")


def add_calendar_months(col: Column, months: int) -> Column:
    """Add calendar months, clamping to month end. Unlike ``add_months``, this preserves the time of day."""
    return col + F.make_ym_interval(F.lit(0), F.lit(months))


def calendar_month_diff(later: Column, earlier: Column) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def calendar_span(later: Column, earlier: Column) -> Column:
    """Return the difference between two dates as a struct of ``years``, ``months`` and ``days``.

    A negative day difference borrows one month, using the length of the earlier date's month, so
    31 January to 1 March is one month and one day.
    """
    days = F.dayofmonth(later) - F.dayofmonth(earlier)
    borrow = (days < 0).cast("int")
    months = calendar_month_diff(later, earlier) - borrow
    return F.struct(
        F.floor(months / 12).cast("int").alias("years"),
        (months % 12).alias("months"),
        (days + borrow * F.dayofmonth(F.last_day(earlier))).alias("days"),
    )


def latest_first_sort_key(timestamp_ntz: Column) -> Column:
    """Return an ascending sort key that orders nulls first, then timestamps from latest to earliest.

    This lets a single ``min_by`` pick the latest row and break ties by the lowest ID.
    """
    return timestamp_ntz_literal(_EPOCH) - timestamp_ntz


def to_epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return (
        (timestamp_ntz - timestamp_ntz_literal(_EPOCH)).cast("decimal(20, 6)")
        * 1_000_000
    ).cast("long")


def utc_midnight(day: Column) -> Column:
    """Return the ``timestamp`` of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_clock(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a ``timestamp`` to the start of its UTC hour."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))
