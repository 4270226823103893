"""Derive real prices, direction labels and predictors from a panel keyed by region and date.

Offsets are row counts within a region, not elapsed time, unless stated otherwise. All windows use
the same ordering, so the full feature set requires only one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lag, lead, try_divide, unix_date

from hearthcast.functions.dates import calendar_features
from hearthcast.functions.numeric import direction_label, inflation_adjust
from hearthcast.functions.series import (
    difference,
    forward_fill,
    series_window,
    pct_change,
    value_at_offset,
)
from hearthcast.settings import BASE_PREDICTORS, HORIZON_WEEKS, LABEL, ROW_KEY, Offsets

LAGGED_COLUMNS = ("rent", "inventory", "unrate")
_REAL_TO_NOMINAL_COLUMNS = {"adj_price": "price", "adj_value": "home_value"}


def with_real_prices(panel_df: DataFrame) -> DataFrame:
    """Add inflation-adjusted ``adj_price`` and, if the panel has home values, ``adj_value``."""
    col_map = {
        real: nominal
        for real, nominal in _REAL_TO_NOMINAL_COLUMNS.items()
        if nominal in panel_df.columns
    }
    return panel_df.withColumns(
        {real: inflation_adjust(nominal) for real, nominal in col_map.items()}
    )


def filter_priced_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a real price. Apply after deriving features, as filtering shifts row offsets."""
    return df.filter(col("adj_price").isNotNull())


def with_row_offset_label(
    panel_df: DataFrame, horizon: int = HORIZON_WEEKS, unknown: int | None = None
) -> DataFrame:
    """Add the real price ``horizon`` rows ahead and a label for whether it is higher.

    ``unknown`` is the label used when either price is missing.
    """
    future_price = lead("adj_price", horizon).over(series_window("region_id"))
    return panel_df.withColumn("next_quarter", future_price).withColumn(
        LABEL, direction_label("adj_price", "next_quarter", unknown)
    )


def with_calendar_label(panel_df: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Add the real price exactly ``weeks`` weeks ahead and its direction label, null if unknown.

    Unlike a row offset, this is unaffected by missing weeks in between.
    """
    day_window = series_window("region_id", time=unix_date("obs_date"))
    return panel_df.withColumns(
        {
            "target_date": date_add("obs_date", 7 * weeks),
            "next_quarter": value_at_offset("adj_price", 7 * weeks, day_window),
        }
    ).withColumn(LABEL, direction_label("adj_price", "next_quarter"))


def with_lags(
    df: DataFrame,
    columns: Sequence[str],
    offsets: Offsets = Offsets(),
    keys: Sequence[str] = ("region_id",),
) -> DataFrame:
    """Add ``<column>_lag<n>`` for each lag, and the year-over-year change ``<column>_yoy``."""
    window = series_window(*keys)
    derived_cols = {}
    for name in columns:
        derived_cols |= {
            f"{name}_lag{n}": lag(name, n).over(window) for n in offsets.lags
        }
        derived_cols[f"{name}_yoy"] = pct_change(name, offsets.yoy_period, window)
    return df.withColumns(derived_cols)


def with_price_returns(panel_df: DataFrame, offsets: Offsets = Offsets()) -> DataFrame:
    """Add ``price_<n>w_return``, the relative change in real price, for each return period."""
    window = series_window("region_id")
    return panel_df.withColumns(
        {
            f"price_{n}w_return": pct_change("adj_price", n, window)
            for n in offsets.return_periods
        }
    )


def with_momentum(panel_df: DataFrame, offsets: Offsets = Offsets()) -> DataFrame:
    """Add price returns, the price-to-value ratio, mortgage rate changes and calendar features."""
    window = series_window("region_id")
    ratio = {"price_vs_value_ratio": try_divide("adj_price", "adj_value")}
    rate_changes = {
        f"interest_{n}w_change": difference("interest", n, window)
        for n in offsets.rate_periods
    }
    return with_price_returns(panel_df, offsets).withColumns(
        ratio | rate_changes | calendar_features()
    )


def with_predictors(panel_df: DataFrame, offsets: Offsets = Offsets()) -> DataFrame:
    """Add all predictors to a panel built from the eight sources, without look-ahead."""
    return with_momentum(
        with_lags(with_real_prices(panel_df), LAGGED_COLUMNS, offsets), offsets
    )


def build_labelled_features(
    panel_df: DataFrame, offsets: Offsets = Offsets(), unknown: int | None = None
) -> DataFrame:
    """The panel with its label and all predictors, the predictors last."""
    df = with_row_offset_label(
        with_predictors(panel_df, offsets), offsets.horizon, unknown
    )
    column_order = (
        *ROW_KEY,
        "cpi",
        "price",
        "home_value",
        "next_quarter",
        LABEL,
        *BASE_PREDICTORS,
    )
    leading_cols = [name for name in column_order if name in df.columns]
    return df.select(
        *leading_cols, *(name for name in df.columns if name not in leading_cols)
    )


def build_sparse_features(
    panel_df: DataFrame, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Derive the label and base predictors from unfilled columns, then forward-fill the predictors."""
    lagged_df = with_lags(with_real_prices(panel_df), LAGGED_COLUMNS)
    window = series_window("region_id")
    return with_row_offset_label(lagged_df, horizon, unknown=0).select(
        *ROW_KEY,
        LABEL,
        *(forward_fill(name, window).alias(name) for name in BASE_PREDICTORS),
    )
