"""Expressions for timezone-naive ledger timestamps. Results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    last_day,
    lit,
    make_dt_interval,
    trunc,
    weekday,
)

from tallywatch.schemas import TIMESTAMP


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a timestamp literal via a string, as ``F.lit`` would interpret a datetime in the system time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast(TIMESTAMP)


def days(num_days: int) -> Column:
    """Return an interval of whole days; adding it preserves the time of day."""
    return make_dt_interval(lit(num_days))


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the date of a timestamp."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def to_whole_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since ``0001-01-01 00:00:00``."""
    return (col(timestamp_col) - timestamp_literal(datetime.min)).cast("long")


def is_weekend(timestamp_col: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(truncate_to_day(timestamp_col)) >= 5


def is_month_end(timestamp_col: str) -> Column:
    """Return whether a timestamp falls in the month-end close, the last two days of its month."""
    return (
        datediff(
            last_day(truncate_to_day(timestamp_col)), truncate_to_day(timestamp_col)
        )
        < 2
    )
