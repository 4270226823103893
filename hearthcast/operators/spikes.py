"""Detect outliers in time series using a rolling median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, sort_array, when

from hearthcast.settings import SERIES_KEY


def flag_spikes(
    readings: DataFrame, n_neighbours: int = 3, factor: float = 3.0
) -> DataFrame:
    """Add a rolling ``local_median`` and flag spikes with a ``reason`` of ``high`` or ``low``.

    The median covers the reading and up to ``n_neighbours`` non-null readings on either side. A
    spike is more than ``factor`` times above or below a positive median. A series has one row per
    date, so window partition size is bounded by the number of dates.
    """
    reading = col("reading")
    median = col("local_median")
    window = Window.partitionBy(*SERIES_KEY, reading.isNull()).orderBy("obs_date")
    window_values = collect_list(reading).over(
        window.rowsBetween(-n_neighbours, n_neighbours)
    )
    median_sql = (
        "get(around, (size(around) - 1) >> 1) / 2 + get(around, size(around) >> 1) / 2"
    )
    reason = when(reading > factor * median, "high").when(
        factor * reading < median, "low"
    )
    return (
        readings.withColumn("around", sort_array(window_values))
        .withColumn("local_median", expr(median_sql))
        .withColumn("reason", when(median > 0, reason))
        .drop("around")
    )
