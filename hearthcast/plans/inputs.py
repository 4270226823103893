"""Shared pipelines that transform source tables into model input. Most queries start from one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthcast.models.history import PanelDataset
from hearthcast.operators.alignment import (
    build_filled_panel,
    build_point_in_time_panel,
    get_priced_dates,
)
from hearthcast.operators.features import (
    build_labelled_features,
    filter_priced_rows,
    with_real_prices,
    with_row_offset_label,
)
from hearthcast.operators.folds import assign_date_folds
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.settings import HORIZON_WEEKS, LABEL, ROW_KEY, Offsets, BacktestSchedule
from hearthcast.sources import storage
from hearthcast.sources.tables import SHEET_TABLES, Sources, read_sources

LEAK_FREE_SCHEDULE = BacktestSchedule(gap=HORIZON_WEEKS)


def build_standard_features(
    sources: Sources, offsets: Offsets = Offsets()
) -> DataFrame:
    """Build the label and predictors on the filled panel. Rows with no future price get label 0."""
    return build_labelled_features(build_filled_panel(sources), offsets, unknown=0)


def build_point_in_time_features(
    sources: Sources, offsets: Offsets = Offsets()
) -> DataFrame:
    """Build the weekly label and predictors without look-ahead. Unknown outcomes get a null label."""
    return build_labelled_features(build_point_in_time_panel(sources), offsets)


def build_leak_free_history(
    features_df: DataFrame, schedule: BacktestSchedule = LEAK_FREE_SCHEDULE
) -> PanelDataset:
    """Stage point-in-time features for training, dropping the early years with no complete row."""
    return PanelDataset.staged(
        filter_priced_rows(features_df), schedule=schedule
    ).since_first_complete()


def build_real_prices(sources: Sources) -> DataFrame:
    """Compute the filled panel's inflation-adjusted prices without reading the other sheets."""
    return with_real_prices(build_filled_panel(sources.prices_only()))


def with_folds(
    df: DataFrame, sources: Sources, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Add ``pos``, ``fold`` and ``fold_start``, which are null on dates where no region has a price.

    Fold assignment depends only on prices, so it skips the other sheets and all feature windows.
    """
    return df.join(_build_fold_calendar(sources, schedule), "obs_date", "left")


def filter_backtest_rows(
    df: DataFrame, sources: Sources, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Return the priced rows in any fold's test set, with the columns added by :func:`with_folds`."""
    return with_folds(filter_priced_rows(df), sources, schedule).filter(
        col("fold").isNotNull()
    )


def build_backtest_actuals(
    sources: Sources,
    schedule: BacktestSchedule = BacktestSchedule(),
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return the inflation-adjusted price, label and fold of every backtest row."""
    return (
        filter_priced_rows(
            with_row_offset_label(build_real_prices(sources), horizon, unknown=0)
        )
        .join(_build_fold_calendar(sources, schedule), "obs_date")
        .filter(col("fold").isNotNull())
        .select(*ROW_KEY, "fold", "fold_start", "adj_price", LABEL)
    )


def _build_fold_calendar(sources: Sources, schedule: BacktestSchedule) -> DataFrame:
    """Build the date-to-fold lookup, which has at most one row per date column of the price sheet."""
    date_folds_df = assign_date_folds(get_priced_dates(sources), schedule)
    fold_start = F.min("obs_date").over(Window.partitionBy("fold"))
    return broadcast_if_small(
        date_folds_df.withColumn("fold_start", fold_start), len(sources.price.dates)
    )


def read_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_backtest_actuals` on the tables in ``data_dir``."""
    return build_backtest_actuals(read_sources(spark, data_dir, ["price"]))


def read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced rows of :func:`build_standard_features` for the tables in ``data_dir``.

    ``data_dir`` may instead be the output directory of the ``model_rows`` query, so that several
    model jobs can reuse the same precomputed features.
    """
    features_path = f"{data_dir}/model_rows"
    price_sheet_path = f"{data_dir}/{SHEET_TABLES['price']}.parquet"
    if storage.exists(spark, features_path) and not storage.exists(
        spark, price_sheet_path
    ):
        return spark.read.parquet(features_path)
    return filter_priced_rows(build_standard_features(read_sources(spark, data_dir)))


def read_history(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> PanelDataset:
    """Stage the output of :func:`read_model_rows` for training."""
    return PanelDataset.staged(read_model_rows(spark, data_dir), schedule=schedule)
