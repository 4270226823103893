"""Prepare the national macroeconomic series shared by all regions.

The series are aggregated to one row per date before any other processing. Their size is then
bounded by the calendar and does not grow with regions, revisions or duplicate rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from hearthcast.functions.numeric import finite_or_null
from hearthcast.functions.series import global_date_window, forward_fill
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.settings import MACRO_SERIES, MACRO_SHIFT_DAYS, SHIFTED_SERIES


def pivot_macro_by_date(macro_df: DataFrame) -> DataFrame:
    """Pivot to one column per macro series, keyed by each value's effective date.

    ``is_release_day`` flags the dates of the shifted series, even if the reading is null.
    """
    series = col("series")
    is_shifted = series.isin(*SHIFTED_SERIES)
    shift_days = when(is_shifted, MACRO_SHIFT_DAYS).otherwise(0)
    reading = finite_or_null("reading")
    return (
        macro_df.filter(series.isin(*MACRO_SERIES))
        .groupBy(date_add("obs_date", shift_days).alias("obs_date"))
        .agg(
            *(
                F.max(when(series == name, reading)).alias(name)
                for name in MACRO_SERIES
            ),
            bool_or(is_shifted).alias("is_release_day"),
        )
    )


@dataclass(frozen=True)
class DailyMacro:
    """Daily lookup table of forward-filled macro values, from the first date to the last.

    Having a row for every day turns an as-of join into an equi-join that does not need to shuffle
    the regional side.
    """

    days: DataFrame
    n_days: int
    last_day: date | None

    @classmethod
    def of(cls, macro_df: DataFrame) -> DailyMacro:
        """Build the lookup table from the long-format macro series."""
        pivoted_df = pivot_macro_by_date(macro_df)
        date_window = global_date_window()
        first_day, last_day = pivoted_df.agg(
            F.min("obs_date"), F.max("obs_date")
        ).first()
        valid_until = coalesce(
            date_sub(lead("obs_date").over(date_window), 1), "obs_date"
        )
        intervals_df = pivoted_df.select(
            sequence("obs_date", valid_until).alias("days"),
            *(forward_fill(name, date_window).alias(name) for name in MACRO_SERIES),
        )
        daily_df = intervals_df.select(
            explode("days").alias("macro_day"), *MACRO_SERIES
        )
        return cls(
            daily_df, (last_day - first_day).days + 1 if last_day else 0, last_day
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each series' latest value as of ``obs_date``, or null before the series starts."""
        lookup_date = least("obs_date", lit(self.last_day).cast("date"))
        daily_df = broadcast_if_small(self.days, self.n_days)
        return df.join(daily_df, lookup_date == col("macro_day"), "left").drop(
            "macro_day"
        )
