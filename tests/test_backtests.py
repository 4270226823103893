"""Tests for backtests, searches and saved models, using synthetic weekly data with a known signal."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from pytest import approx

from hearthcast.models.backtest import run_backtest, fit_and_predict
from hearthcast.models.base import Classifier, Model
from hearthcast.models.forest import RandomForest
from hearthcast.models.median_rule import MedianRule
from hearthcast.models.regional import backtest_by_region
from hearthcast.models.resumable import ResumableBacktest
from hearthcast.settings import BacktestSchedule
from tests.support import (
    NAN,
    SYNTHETIC_PREDICTORS,
    SYNTHETIC_SCHEDULE,
    collect_columns_by_week,
    mcc,
    make_synthetic_history,
    make_synthetic_rows,
    collect_sorted_tuples,
    week,
    make_weekly_df,
)

FOREST = RandomForest(n_trees=8, max_depth=3, max_features=2)
MEDIAN_RULE = MedianRule("signal")


@dataclass(frozen=True)
class SignClassifier(Classifier, Model):
    """Stub classifier that predicts one of two fixed probabilities from the sign of a feature."""

    feature: str
    p_positive: float = 0.75

    def fit(self, train):
        return self

    def transform(self, df, output="p_up"):
        p_up = when(col(self.feature) > 0, self.p_positive).otherwise(
            1 - self.p_positive
        )
        return df.withColumn(output, p_up)


def collect_predictions(result):
    return pd.DataFrame(collect_columns_by_week(result.predictions()))


@pytest.fixture(scope="module")
def forest_result(history):
    return run_backtest(history, FOREST)


def test_backtest_predicts_each_test_row_once_and_learns_signal(forest_result):
    predictions = collect_predictions(forest_result)
    assert predictions.groupby("fold").size().tolist() == [150, 150, 60]
    assert not predictions.duplicated(["region_id", "obs_date"]).any()
    assert predictions.p_up.between(0, 1).all()
    assert (predictions.prediction == (predictions.p_up > 0.5)).all()
    assert (predictions.train_last_date < predictions.fold_start).all()
    assert mcc(predictions) > 0.6


def test_backtest_returns_last_model_and_its_test_rows(forest_result):
    last_fold = forest_result.last
    rescored = collect_columns_by_week(last_fold.model.predict(last_fold.test_rows))[
        "p_up"
    ]
    assert (
        rescored == collect_predictions(forest_result).query("fold == 2").p_up.tolist()
    )


def test_no_label_leakage_from_current_or_later_folds(spark, forest_result):
    pdf = make_synthetic_rows()
    pdf.loc[pdf.obs_date >= week(65), "went_up"] ^= 1
    before = collect_predictions(forest_result)
    after = collect_predictions(
        run_backtest(make_synthetic_history(spark, pdf), FOREST)
    )
    assert before.query("fold < 2").p_up.equals(after.query("fold < 2").p_up)
    assert not before.query("fold == 2").p_up.equals(after.query("fold == 2").p_up)


def test_folds_without_training_rows_are_skipped(spark):
    pdf = make_synthetic_rows()
    pdf.loc[pdf.obs_date < week(45), "noise"] = np.nan
    result = run_backtest(make_synthetic_history(spark, pdf), SignClassifier("signal"))
    assert [fitted_fold.fold.number for fitted_fold in result.fitted] == [1, 2]


def test_history_too_short_for_a_fold_returns_no_predictions(history, forest_result):
    result = run_backtest(replace(history, schedule=BacktestSchedule()), FOREST)
    assert result.last is None
    assert result.predictions().count() == 0
    assert result.predictions().dtypes == forest_result.predictions().dtypes


def test_missing_test_values_are_imputed_with_median_of_complete_training_rows(spark):
    train_df = make_weekly_df(
        spark, x=[1, 2, 3, 4, 99], y=[0, 0, 0, 0, NAN], went_up=[0, 0, 1, 1, 1]
    )
    test_df = make_weekly_df(spark, x=[None, 3, NAN], y=[0, None, 0])
    predictions, model = fit_and_predict(MedianRule("x"), train_df, test_df, ["x", "y"])
    predictions = collect_columns_by_week(predictions)
    assert (model.cut_point, predictions["x"], predictions["prediction"]) == (
        2.5,
        [2.5, 3, 2.5],
        [0, 1, 0],
    )
    with pytest.raises(ValueError, match="no training row"):
        fit_and_predict(MedianRule("x"), train_df.limit(0), test_df, ["x", "y"])


def test_resumed_backtest_matches_uninterrupted_run(history, tmp_path):
    initial = ResumableBacktest(history, MEDIAN_RULE, str(tmp_path))
    assert initial.run(max_folds=1) == [0]
    initial.predictions().write.parquet(f"{initial.path}/fold-1")

    resumed = ResumableBacktest(history, MEDIAN_RULE, str(tmp_path))
    assert resumed.run() == [1, 2]
    stored_df = resumed.predictions()
    assert collect_sorted_tuples(stored_df.select("fold", "run_no").distinct()) == [
        (0, 1),
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_tuples(stored_df.drop("run_no")) == collect_sorted_tuples(
        run_backtest(history, MEDIAN_RULE).predictions()
    )

    assert resumed.run() == []
    assert sorted(resumed.predictions().inputFiles()) == sorted(stored_df.inputFiles())


def test_checkpoints_are_not_reused_when_settings_or_data_change(history, tmp_path):
    def get_checkpoint_path(history, classifier):
        return ResumableBacktest(history, classifier, str(tmp_path)).path

    revised_df = history.rows.withColumn("noise", col("noise") + 1)
    paths = [
        get_checkpoint_path(history, MEDIAN_RULE),
        get_checkpoint_path(history, MedianRule("noise")),
        get_checkpoint_path(
            replace(history, schedule=BacktestSchedule(start=41, step=25)), MEDIAN_RULE
        ),
        get_checkpoint_path(replace(history, rows=revised_df), MEDIAN_RULE),
    ]
    assert len(set(paths)) == len(paths)
    assert (
        get_checkpoint_path(
            replace(history, rows=history.rows.repartition(3)), MEDIAN_RULE
        )
        == paths[0]
    )


def run_regional_backtest(backtest_fn, df, settings):
    return backtest_fn(df, settings, SYNTHETIC_PREDICTORS, SYNTHETIC_SCHEDULE)


def test_regions_are_backtested_independently(spark, history):
    ends_early = (col("region_id") == 5) & (col("obs_date") >= week(40))
    starts_late = (col("region_id") == 4) & (col("obs_date") < week(30))
    df = history.rows.where(~ends_early & ~starts_late)
    predictions = run_regional_backtest(backtest_by_region, df, FOREST)
    single_region_df = run_regional_backtest(
        backtest_by_region, df.where("region_id = 4"), FOREST
    )
    assert collect_sorted_tuples(
        predictions.where("region_id = 4")
    ) == collect_sorted_tuples(single_region_df)

    predictions = predictions.toPandas()
    complete_pdf = make_synthetic_rows().dropna().query("region_id == 4")
    assert predictions.groupby("region_id").size().to_dict() == {
        0: 60,
        1: 60,
        2: 60,
        3: 60,
        4: 30,
    }
    n_train = (
        predictions.query("region_id == 4").groupby("fold").n_train.first().tolist()
    )
    assert n_train == [
        complete_pdf.obs_date.between(week(30), week(n)).sum() for n in (69, 94)
    ]
    assert mcc(predictions) > 0.6
