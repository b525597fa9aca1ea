"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to exact microseconds since the Unix epoch."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )


def time_bucket_index(micros: Column, interval: timedelta) -> Column:
    """Return the index of the tumbling window of length `interval` that contains a time in microseconds."""
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", micros - F.pmod(micros, interval_micros), interval_micros
    )


def month_start(column: str) -> Column:
    return F.expr(f"trunc(CAST({column} AS DATE), 'MM')")


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def moment(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `F.lit` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def calendar_day(day: date) -> Column:
    """Build a DATE literal; `F.lit` rejects years before 1000."""
    return F.expr(f"DATE '{day.isoformat()}'")


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + DAY * offset for offset in range((end - start).days + 1)]


def expand_dates(dates: Iterable[date], margin_days: int) -> list[date]:
    """Return all dates within `margin_days` of any input date, limited to the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-margin_days, margin_days + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]
