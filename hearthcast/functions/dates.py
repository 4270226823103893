"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    lit,
    month,
    next_day,
    timestamp_add,
    trunc,
    unix_micros,
    weekofyear,
    year,
)

from hearthcast.functions.columns import ColumnOrName, string_array


def month_start(date_col: ColumnOrName = "obs_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index, where a difference of 12 is one year."""
    return year(date_col) * 12 + month(date_col)


def week_end(date_col: ColumnOrName) -> Column:
    """Return the Saturday that ends the date's Sunday-to-Saturday week."""
    return next_day(date_sub(date_col, 1), "Sat")


def calendar_features(date_col: ColumnOrName = "obs_date") -> dict[str, Column]:
    """Return the calendar features: month (1 to 12) and ISO week (1 to 53)."""
    return {"month_of_year": month(date_col), "week_of_year": weekofyear(date_col)}


def to_utc_timestamp_ntz(timestamp_col: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp_col), epoch)


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal from dates."""
    return string_array([day.isoformat() for day in dates]).cast("array<date>")
