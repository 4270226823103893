"""Score the naive baselines that a model must beat to be worth running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lag, lit, unix_date

from hearthcast.functions.numeric import direction_label
from hearthcast.functions.series import series_window, value_at_offset
from hearthcast.operators.features import with_row_offset_label
from hearthcast.operators.metrics import compute_binary_metrics
from hearthcast.plans.inputs import filter_backtest_rows, build_real_prices
from hearthcast.settings import HORIZON_WEEKS, LABEL, BacktestSchedule
from hearthcast.sources.tables import read_sources

_YEAR_DAYS = 52 * 7


def naive_baselines(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Score four naive baselines on the same rows and labels used to backtest the models.

    ``last_quarter`` predicts the previous quarter's direction, and ``last_year`` predicts the label
    of the same week a year earlier. Both default to down when that value is unknown.
    """
    sources = read_sources(spark, data_dir, ["price"])
    prev_quarter_price = lag("adj_price", HORIZON_WEEKS).over(
        series_window("region_id")
    )
    day_window = series_window("region_id", time=unix_date("obs_date"))
    rules = {
        "always_down": lit(0),
        "always_up": lit(1),
        "last_quarter": direction_label(prev_quarter_price, "adj_price", unknown=0),
        "last_year": coalesce(value_at_offset(LABEL, -_YEAR_DAYS, day_window), lit(0)),
    }
    predictions = with_row_offset_label(
        build_real_prices(sources), unknown=0
    ).withColumns(rules)
    backtest_rows = filter_backtest_rows(predictions, sources, schedule)
    return compute_binary_metrics(
        backtest_rows.unpivot(LABEL, list(rules), "rule", "prediction"), ["rule"]
    )
