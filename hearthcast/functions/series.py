"""Window expressions for time series.

These expect one row per series and date. Each window partition is then bounded by the number of
dates, regardless of how many series or revisions there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, desc, first, lag, last, product

from hearthcast.functions.columns import ColumnOrName, as_column
from hearthcast.functions.numeric import relative_change


def series_window(*keys: str, time: ColumnOrName = "obs_date") -> WindowSpec:
    """Partition by ``keys`` and order by ``time``. Expressions over it share a shuffle and sort."""
    return Window.partitionBy(*keys).orderBy(time)


def global_date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only on tables with one row per date."""
    return Window.orderBy("obs_date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def forward_fill(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the latest non-null value at or before each row."""
    return last(value, ignorenulls=True).over(expanding_window(window))


def backward_fill(
    value: ColumnOrName, keys: Sequence[str], time: str = "obs_date"
) -> Column:
    """Return the earliest non-null value at or after each row.

    Implemented as a forward fill in descending time order, because Spark would rescan an
    unbounded-following frame for every row.
    """
    return forward_fill(value, series_window(*keys, time=desc(time)))


def forward_backward_fill(value: ColumnOrName, window: WindowSpec) -> Column:
    """Forward-fill, then backfill leading nulls with the first non-null value, in a single sort."""
    first_value = first(value, ignorenulls=True).over(full_partition_window(window))
    return coalesce(forward_fill(value, window), first_value)


def pct_change(value: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the relative change from ``periods`` rows earlier. Nulls are not filled."""
    return relative_change(value, lag(value, periods).over(window))


def difference(value: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the difference from the value ``periods`` rows earlier."""
    return as_column(value) - lag(value, periods).over(window)


def value_at_offset(value: ColumnOrName, offset: int, window: WindowSpec) -> Column:
    """Return the value at exactly ``offset`` on the numeric ordering column, or null if absent."""
    return first(value).over(window.rangeBetween(offset, offset))


def cumulative_growth(rate: ColumnOrName, window: WindowSpec) -> Column:
    """Return the cumulative product of ``1 + rate``."""
    return product(1 + as_column(rate)).over(expanding_window(window))
