"""Backtest and tune a custom classifier. The median rule is the default."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from hearthcast.functions.scores import TIE_DECIMALS
from hearthcast.models.backtest import run_backtest
from hearthcast.models.base import Classifier
from hearthcast.models.median_rule import MedianRule
from hearthcast.models.mllib import MLlibClassifier
from hearthcast.models.resumable import ResumableBacktest
from hearthcast.models.tuning import Grid, Settings, grid_search
from hearthcast.operators.metrics import compute_fold_accuracy
from hearthcast.plans.inputs import read_history
from hearthcast.plans.training.backtests import store_backtest
from hearthcast.settings import LABEL, PREDICTORS, ROW_KEY
from hearthcast.sources import storage

MEDIAN_RULE_PARAM_GRID = {"feature": tuple(sorted(PREDICTORS))}


def custom_classifier_backtest(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier = MedianRule(),
    model_columns: Sequence[str] = ("cut_point",),
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest any classifier with the same folds, imputation and prediction as the built-in models.

    ``model_columns`` lists extra model output columns to include in the result. The last fold's
    model and test rows are saved with the predictions.
    """
    job_name = "custom_classifier_backtest"
    result = run_backtest(read_history(spark, data_dir), classifier)
    output_path = storage.resolve_output_dir(spark, output_dir, job_name)
    predictions_df = store_backtest(
        result, classifier, job_name, output_path, *model_columns
    )
    return predictions_df.select(
        *ROW_KEY, "fold", LABEL, *model_columns, "p_up", "prediction"
    )


def linear_backtest(
    spark: SparkSession, data_dir: str, penalty: float = 0.1
) -> DataFrame:
    """Backtest a ridge logistic regression as a linear baseline for the tree models."""
    classifier = MLlibClassifier(LogisticRegression(regParam=penalty))
    return custom_classifier_backtest(spark, data_dir, classifier, model_columns=())


def custom_classifier_tuning(
    spark: SparkSession,
    data_dir: str,
    classifier_factory: Callable[..., Classifier] = MedianRule,
    param_grid: Grid = MEDIAN_RULE_PARAM_GRID,
    fixed_params: Settings | None = None,
) -> DataFrame:
    """Tune any classifier by grid search. By default, find the best predictor for the median rule."""
    tuning = grid_search(
        read_history(spark, data_dir),
        classifier_factory,
        param_grid,
        fixed_params,
        TIE_DECIMALS,
    )
    return tuning.table(spark).drop("candidate_no")


def resume_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: Classifier = MedianRule(),
    first_run_folds: int = 2,
) -> DataFrame:
    """Backtest in two runs, with the second resuming from the first run's saved results.

    Returns each fold's accuracy, computed from the saved predictions, and the run that fitted it.
    """
    dataset = read_history(spark, data_dir)
    output_path = storage.resolve_output_dir(spark, output_dir, "resume_backtest")
    ResumableBacktest(dataset, classifier, output_path).run(first_run_folds)
    resumed_backtest = ResumableBacktest(dataset, classifier, output_path)
    resumed_backtest.run()
    accuracy_df = compute_fold_accuracy(resumed_backtest.predictions(), by=["run_no"])
    return accuracy_df.select("fold", "n", "n_correct", "accuracy", "run_no")
