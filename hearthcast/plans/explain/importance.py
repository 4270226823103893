"""Rank predictors by feature importance in the backtested random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.models.backtest import run_backtest
from hearthcast.models.base import Classifier, fit_per_training_set
from hearthcast.models.forest import SHALLOW_FOREST, RandomForest
from hearthcast.models.importance import N_SHUFFLES, impurity_shares, shuffle_importance
from hearthcast.operators.metrics import rank_features
from hearthcast.plans.inputs import read_history
from hearthcast.settings import BacktestSchedule
from hearthcast.sources.schemas import create_small_df

_PERMUTATION_SCHEMA = (
    "feature string, n_rows bigint, base_accuracy double, importance double, "
    "importance_std double, importance_rank int"
)
_IMPURITY_SCHEMA = "fold int, feature string, n_train bigint, importance double"


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier = SHALLOW_FOREST,
    schedule: BacktestSchedule = BacktestSchedule(),
    n_shuffles: int = N_SHUFFLES,
) -> DataFrame:
    """Rank predictors by the drop in the last fold's held-out accuracy when each is permuted."""
    history = read_history(spark, data_dir, schedule)
    last_fold = run_backtest(history, classifier, history.folds()[-1:]).last
    if last_fold is None:
        return create_small_df(spark, [], _PERMUTATION_SCHEMA)
    return shuffle_importance(
        last_fold.model, last_fold.test_rows, history.predictors, n_shuffles
    )


def impurity_importance(
    spark: SparkSession,
    data_dir: str,
    forest: RandomForest = SHALLOW_FOREST,
    schedule: BacktestSchedule = BacktestSchedule(),
) -> DataFrame:
    """Rank predictors by normalized Gini importance per fold, to show changes over time."""
    history = read_history(spark, data_dir, schedule)
    folds = [fold for fold in history.folds() if fold.n_train]
    models = fit_per_training_set(
        forest, [history.training_set(fold) for fold in folds]
    )
    importance_rows = (
        (fold.number, feature, fold.n_train, importance)
        for fold, model in zip(folds, models)
        for feature, importance in impurity_shares(model).items()
    )
    return rank_features(
        create_small_df(spark, importance_rows, _IMPURITY_SCHEMA),
        "importance",
        ["fold"],
    )
