"""Date and timestamp helpers.

All timestamps are stored as ``timestamp_ntz`` in UTC, so that dates and keys are independent of
the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def list_dates_inclusive(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` column (session time zone) to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Convert every ``timestamp`` column (session time zone) with :func:`to_utc`."""
    utc_columns = {
        name: to_utc(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(utc_columns) if utc_columns else df


def to_utc_date(timestamp: Column | str) -> Column:
    """Extract the date from a UTC timestamp."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(1))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))
