"""Column names, keys and default settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

ROW_KEY = ("region_id", "obs_date")
SERIES_KEY = ("region_id", "measure")
OBSERVATION_KEY = ("region_id", "measure", "obs_date")
FORECAST_KEY = ("model_name", "region_id", "obs_date")
LABEL = "went_up"

NATIONAL_REGION_NAME = "Nationwide"
MEASURES = ("price", "home_value", "rent", "inventory")

# The column holding the original observation date of each forward-filled measure.
MEASURE_DATE_COLUMNS = {
    "price": "price_date",
    "home_value": "value_date",
    "rent": "rent_date",
    "inventory": "inventory_date",
}

# National macroeconomic series. The first three are shifted two days later, which aligns Thursday's
# mortgage rate with the Saturday that ends a price week.
MACRO_SERIES = ("interest", "vacancy", "cpi", "unrate")
SHIFTED_SERIES = ("interest", "vacancy", "cpi")
MACRO_SHIFT_DAYS = 2

# The value columns of an aligned panel, one for each of the eight sources.
PANEL_COLUMNS = (
    "interest",
    "vacancy",
    "cpi",
    "price",
    "home_value",
    "rent",
    "inventory",
    "unrate",
)

# Model inputs: levels and their lags, then momentum, interest rate changes and seasonality.
BASE_PREDICTORS = (
    "interest",
    "vacancy",
    "adj_price",
    "adj_value",
    "rent",
    "inventory",
    "rent_lag1",
    "rent_lag3",
    "inventory_lag1",
    "inventory_lag3",
    "rent_yoy",
    "inventory_yoy",
    "unrate",
    "unrate_lag1",
    "unrate_lag3",
    "unrate_yoy",
)
MOMENTUM_PREDICTORS = (
    "price_4w_return",
    "price_26w_return",
    "price_52w_return",
    "price_vs_value_ratio",
    "interest_4w_change",
    "interest_52w_change",
    "month_of_year",
    "week_of_year",
)
PREDICTORS = BASE_PREDICTORS + MOMENTUM_PREDICTORS

HORIZON_WEEKS = 13
MODEL_SEED = 1
COIN_FLIP_SEED = 42


@dataclass(frozen=True)
class Offsets:
    """Row offsets for the label's lead and the predictors' lags."""

    horizon: int = HORIZON_WEEKS
    lags: tuple[int, ...] = (1, 3)
    yoy_period: int = 12
    return_periods: tuple[int, ...] = (4, 26, 52)
    rate_periods: tuple[int, ...] = (4, 52)

    def __post_init__(self) -> None:
        offsets = (self.horizon, self.yoy_period, *self.lags)
        if min(*offsets, *self.return_periods, *self.rate_periods) < 1:
            raise ValueError(f"every offset must be at least one row: {self}")


@dataclass(frozen=True)
class BacktestSchedule:
    """An expanding-window backtest schedule, measured in distinct dates.

    The first fold tests ``step`` dates beginning at index ``start``. Training ends ``gap`` dates
    before a test period; a gap of one horizon stops test prices leaking into the training labels.
    Tuning uses ``n_splits`` splits of the first ``start`` dates.
    """

    start: int = 260
    step: int = 52
    gap: int = 0
    n_splits: int = 3

    def __post_init__(self) -> None:
        if min(self.start, self.step, self.n_splits) < 1 or self.gap < 0:
            raise ValueError(
                f"start, step and n_splits must be positive, gap not negative: {self}"
            )
