"""Align, fill and derive features from the feed's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from hearthcast.functions.numeric import relative_change
from hearthcast.operators.features import (
    with_calendar_label,
    with_lags,
    with_momentum,
    with_real_prices,
)
from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.operators.macro import DailyMacro
from hearthcast.operators.readings import compute_monthly_changes, with_filled_readings
from hearthcast.operators.releases import compute_as_of_updates, forward_fill_weekly
from hearthcast.operators.standing import get_latest_readings
from hearthcast.operators.timejoins import (
    join_same_month,
    one_measure,
    side_by_side,
    weekly_panel,
)
from hearthcast.settings import HORIZON_WEEKS, LABEL, ROW_KEY, SERIES_KEY, Offsets
from hearthcast.sources.tables import read_macro, read_releases, read_sheets


def read_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release feed, deduplicated to the latest reading per series and date."""
    return get_latest_readings(read_releases(spark, data_dir))


def align_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each region's four measures into columns, keeping dates present in any measure."""
    return side_by_side(read_latest_readings(spark, data_dir))


def month_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weekly price to the home value of the same calendar month and add their ratio."""
    readings = read_latest_readings(spark, data_dir)
    weekly_prices = one_measure(readings, "price")
    monthly_values = one_measure(readings, "home_value")
    ratio = try_divide("price", "home_value").alias("price_vs_value_ratio")
    joined = join_same_month(weekly_prices, monthly_values, "value_date")
    return joined.select(
        *ROW_KEY, "obs_month", "price", "value_date", "home_value", ratio
    )


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join weekly prices to each lower-frequency regional and national series."""
    return weekly_panel(
        read_latest_readings(spark, data_dir),
        DailyMacro.of(read_macro(spark, data_dir)),
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each series forward, backward and in both directions, with each value's source date."""
    return with_filled_readings(read_latest_readings(spark, data_dir))


def lag_features(
    spark: SparkSession, data_dir: str, offsets: Offsets = Offsets()
) -> DataFrame:
    """Add row-based lags and the twelve-row relative change to each series."""
    return with_lags(
        read_latest_readings(spark, data_dir), ["reading"], offsets, SERIES_KEY
    )


def momentum_features(
    spark: SparkSession, data_dir: str, offsets: Offsets = Offsets()
) -> DataFrame:
    """Compute the weekly real price and its momentum, mean-reversion, rate and seasonal features."""
    panel = asof_join(spark, data_dir)
    input_cols = [name for name in panel.columns if name not in ROW_KEY]
    return with_momentum(with_real_prices(panel), offsets).drop(*input_cols)


def direction_labels(
    spark: SparkSession, data_dir: str, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Label whether the real price is higher exactly ``weeks`` weeks later, or null if unknown."""
    prices = one_measure(read_latest_readings(spark, data_dir), "price")
    real_prices = with_real_prices(
        DailyMacro.of(read_macro(spark, data_dir)).attach(prices)
    )
    quarter_return = relative_change("next_quarter", "adj_price").alias(
        "quarter_return"
    )
    return with_calendar_label(real_prices, weeks).select(
        *ROW_KEY, "target_date", "adj_price", "next_quarter", LABEL, quarter_return
    )


def calendar_yoy(
    spark: SparkSession, data_dir: str, offsets: Offsets = Offsets()
) -> DataFrame:
    """Compute month-over-month, three-month and year-over-year changes for each series."""
    return compute_monthly_changes(read_latest_readings(spark, data_dir), offsets)


def vintage_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly point-in-time panel per region, excluding later revisions and late data."""
    price_sheet = read_sheets(spark, data_dir, ["price"])["price"]
    updates = compute_as_of_updates(read_releases(spark, data_dir), price_sheet.dates)
    matched_updates = updates.join(
        with_shuffle_hint(price_sheet.rows.select("region_id")),
        "region_id",
        "left_semi",
    )
    return forward_fill_weekly(matched_updates, price_sheet.dates).select(
        "region_id",
        "known_on",
        "measure",
        "obs_date",
        "reading",
        "release_id",
        "age_days",
    )
