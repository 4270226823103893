"""Fill, resample and profile long-format readings, which have one row per series and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    max_by,
    percentile_approx,
    row_number,
    when,
)

from hearthcast.functions.dates import month_index, month_start
from hearthcast.functions.numeric import relative_change
from hearthcast.functions.series import (
    backward_fill,
    forward_fill,
    series_window,
    value_at_offset,
)
from hearthcast.settings import SERIES_KEY, Offsets

# 2**14 HyperLogLog registers give about 0.8% error in region counts; quantile rank error is within 0.1%.
_REGION_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def with_filled_readings(readings_df: DataFrame) -> DataFrame:
    """Add the forward-filled, backfilled and coalesced readings, and the coalesced one's source date."""
    window = series_window(*SERIES_KEY)
    reading_date = when(col("reading").isNotNull(), col("obs_date"))
    return readings_df.withColumns(
        {
            "forward_filled": forward_fill("reading", window),
            "backward_filled": backward_fill("reading", SERIES_KEY),
            "date_before": forward_fill(reading_date, window),
            "date_after": backward_fill(reading_date, SERIES_KEY),
        }
    ).select(
        *readings_df.columns,
        "forward_filled",
        "backward_filled",
        coalesce("forward_filled", "backward_filled").alias("filled"),
        coalesce("date_before", "date_after").alias("source_date"),
    )


def compute_monthly_changes(
    readings_df: DataFrame, offsets: Offsets = Offsets()
) -> DataFrame:
    """Resample to each month's last non-null reading, with calendar-month lags and YoY change."""
    month_window = series_window(*SERIES_KEY, time="month_no")
    prior_year_reading = value_at_offset("reading", -offsets.yoy_period, month_window)
    return (
        readings_df.filter(col("reading").isNotNull())
        .groupBy(*SERIES_KEY, month_start().alias("obs_month"))
        .agg(max_by("reading", "obs_date").alias("reading"))
        .withColumn("month_no", month_index("obs_month"))
        .select(
            *SERIES_KEY,
            "obs_month",
            "reading",
            *(
                value_at_offset("reading", -n, month_window).alias(f"reading_lag{n}")
                for n in offsets.lags
            ),
            relative_change("reading", prior_year_reading).alias("reading_yoy"),
        )
    )


def compute_coverage(readings_df: DataFrame) -> DataFrame:
    """Compute each series' date range, longest run of nulls and longest gap between readings."""
    window = series_window(*SERIES_KEY)
    has_reading = col("reading").isNotNull()
    row_no = col("row_no")
    return (
        readings_df.withColumns(
            {
                "row_no": row_number().over(window),
                "read_on": when(has_reading, col("obs_date")),
            }
        )
        .withColumns(
            {
                "last_read_row": forward_fill(when(has_reading, row_no), window),
                "last_read_on": forward_fill("read_on", window),
            }
        )
        .withColumn("gap_days", datediff("read_on", lag("last_read_on").over(window)))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_reading).alias("n_missing"),
            F.min("read_on").alias("first_date"),
            F.max("read_on").alias("last_date"),
            F.max(row_no - coalesce("last_read_row", lit(0))).alias("longest_null_run"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )


def compute_monthly_profile(readings_df: DataFrame) -> DataFrame:
    """Estimate distinct region counts and quantiles per measure and month using fixed-size sketches."""
    quantiles = percentile_approx(
        "reading", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    approx_regions = hll_sketch_estimate(
        hll_sketch_agg("region_id", _REGION_SKETCH_BITS)
    )
    return (
        readings_df.filter(col("reading").isNotNull())
        .groupBy("measure", month_start().alias("obs_month"))
        .agg(
            count("*").alias("n_readings"),
            approx_regions.alias("approx_regions"),
            *(quantiles[idx].alias(name) for idx, name in enumerate(_QUANTILES)),
        )
    )
