"""Run a custom study with any binary target, predictors and classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lead, lit

from hearthcast.functions.numeric import direction_label
from hearthcast.functions.scores import TIE_DECIMALS
from hearthcast.functions.series import series_window
from hearthcast.models.backtest import FittedFold, run_backtest
from hearthcast.models.base import Classifier
from hearthcast.models.history import PanelDataset
from hearthcast.models.nearest_median import NearestMedian
from hearthcast.models.tuning import Grid, Tuning, grid_search
from hearthcast.operators.features import filter_priced_rows
from hearthcast.plans.inputs import build_point_in_time_features
from hearthcast.plans.training.backtests import store_backtest
from hearthcast.settings import HORIZON_WEEKS, LABEL, ROW_KEY, BacktestSchedule
from hearthcast.sources import storage
from hearthcast.sources.tables import read_sources

INVENTORY_PREDICTORS = ("inventory_yoy", "price_4w_return", "price_26w_return")


@dataclass(frozen=True)
class StudyResult:
    """Tuning results, saved predictions with the target, and the last fold's model and test rows."""

    tuning: Tuning
    predictions: DataFrame
    last: FittedFold | None


def tune_and_backtest(
    df: DataFrame,
    target_col: str,
    predictors: Sequence[str],
    classifier_factory: Callable[..., Classifier],
    param_grid: Grid,
    output_dir: str | None = None,
    schedule: BacktestSchedule = BacktestSchedule(),
) -> StudyResult:
    """Tune a classifier's hyperparameters once, backtest it on ``df``, and write the reports.

    ``df`` must have one row per region and date. The classifier need not output probabilities.
    """
    dataset = PanelDataset.staged(df, predictors, schedule, target_col)
    tuning = grid_search(
        dataset, classifier_factory, param_grid, tie_decimals=TIE_DECIMALS
    )
    classifier = classifier_factory(**tuning.best_settings)
    result = run_backtest(dataset, classifier)
    output_path = storage.resolve_output_dir(dataset.spark, output_dir, "study")
    predictions_df = store_backtest(result, classifier, "study", output_path)
    return StudyResult(
        tuning, predictions_df.withColumnRenamed(LABEL, target_col), result.last
    )


def custom_study_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and backtest a nearest-median classifier on whether inventory rises over the next quarter."""
    future_inventory = lead("inventory", HORIZON_WEEKS).over(series_window("region_id"))
    features_df = build_point_in_time_features(read_sources(spark, data_dir))
    labelled_df = filter_priced_rows(
        features_df.withColumn(
            "inventory_up", direction_label("inventory", future_inventory)
        )
    )
    param_grid = {"distance_power": (1, 2)}
    study = tune_and_backtest(
        labelled_df,
        "inventory_up",
        INVENTORY_PREDICTORS,
        NearestMedian,
        param_grid,
        output_dir,
    )
    best_param_cols = (
        lit(value).alias(name) for name, value in study.tuning.best_settings.items()
    )
    predictions_df = study.predictions
    return predictions_df.select(
        *ROW_KEY, "fold", "inventory_up", "n_train", *best_param_cols, "prediction"
    )
