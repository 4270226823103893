"""Compute classification metrics for the logged models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthcast.functions.scores import CONFUSION_CELLS, METRIC_NAMES
from hearthcast.models.voting import vote_on_calls
from hearthcast.operators.metrics import (
    compute_fold_accuracy,
    compute_binary_metrics,
    compute_calibration,
    build_classification_report,
    unpivot_confusion_counts,
    flag_best_by_mcc,
    join_forecasts_to_actuals,
    compute_metrics_by_threshold,
    format_scores,
)
from hearthcast.operators.rivalry import compute_pairwise_accuracy_diffs
from hearthcast.operators.standing import get_latest_forecasts
from hearthcast.plans.inputs import read_actuals
from hearthcast.settings import FORECAST_KEY, LABEL
from hearthcast.sources.tables import read_forecast_log

OUTCOME_COLUMNS = (
    *FORECAST_KEY,
    "fold",
    "adj_price",
    LABEL,
    "p_up",
    "prediction",
    "is_correct",
)
ENSEMBLE_MEMBERS = {"p_forest": "desk_forest", "p_booster": "desk_booster"}


def read_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest forecast per model, region and date from the forecast log."""
    return get_latest_forecasts(read_forecast_log(spark, data_dir)).select(
        *FORECAST_KEY, "p_up"
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest forecasts for the backtest rows, joined to their actuals."""
    return join_forecasts_to_actuals(
        read_latest_forecasts(spark, data_dir), read_actuals(spark, data_dir)
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged forecast with its real price, actual direction and ``is_correct`` flag."""
    return read_outcomes(spark, data_dir).select(*OUTCOME_COLUMNS)


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged models on the five main metrics, formatted as text for reporting."""
    return format_scores(compute_binary_metrics(read_outcomes(spark, data_dir)))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model pair's accuracy difference on shared forecasts, with standard error."""
    return compute_pairwise_accuracy_diffs(read_outcomes(spark, data_dir))


def calibration_table(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Measure how well each model's probabilities are calibrated, which soft voting relies on."""
    return compute_calibration(read_outcomes(spark, data_dir), n_bands=n_bands)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged model's forecasts by actual and predicted direction."""
    return unpivot_confusion_counts(
        compute_binary_metrics(read_outcomes(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per logged model and direction, with their averages."""
    return build_classification_report(
        compute_binary_metrics(read_outcomes(spark, data_dir))
    )


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy per fold, to reveal the regimes where it fails."""
    return compute_fold_accuracy(read_outcomes(spark, data_dir))


def regional_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per region and model, and flag each region's best model by MCC."""
    metrics = compute_binary_metrics(
        read_outcomes(spark, data_dir), ["region_id", "model_name"]
    )
    baseline_accuracy = ((col("n") - col("n_up")) / col("n")).alias(
        "always_down_accuracy"
    )
    ranked = flag_best_by_mcc(metrics, within=["region_id"], tie_break="model_name")
    return ranked.select(
        "region_id", "model_name", "n", *METRIC_NAMES, baseline_accuracy, "is_best"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at thresholds from 5% to 95%, and flag the best by MCC."""
    metrics = compute_metrics_by_threshold(read_outcomes(spark, data_dir))
    ranked = flag_best_by_mcc(metrics, within=["model_name"], tie_break="cut_percent")
    return ranked.select(
        "model_name", "cut_percent", *CONFUSION_CELLS, *METRIC_NAMES, "is_best"
    )


def soft_vote(
    spark: SparkSession, data_dir: str, members: Mapping[str, str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Average the members' probabilities into an ensemble forecast where all members have one."""
    return vote_on_calls(read_latest_forecasts(spark, data_dir), members)
