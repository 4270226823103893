"""Tests for custom studies that use alternative targets and classifiers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC
from pytest import approx

from hearthcast.models.history import PanelDataset
from hearthcast.models.mllib import MLlibClassifier
from hearthcast.models.nearest_median import NearestMedian
from hearthcast.plans.jobs.custom_study import (
    tune_and_backtest,
)
from tests.support import SYNTHETIC_SCHEDULE, mcc

KEY = ["region_id", "obs_date"]


def test_non_probabilistic_classifier_learns_custom_target(history):
    def make_svm(penalty):
        return MLlibClassifier(LinearSVC(regParam=penalty, maxIter=5))

    labeled_df = history.rows.selectExpr("*", "went_up = 0 AS fell")
    param_grid = {"penalty": (1e4, 0.01)}
    study = tune_and_backtest(
        labeled_df,
        "fell",
        ["signal"],
        make_svm,
        param_grid,
        schedule=SYNTHETIC_SCHEDULE,
    )
    predictions_pdf = study.predictions.toPandas()
    assert study.tuning.best_settings == {"penalty": 0.01}
    assert (predictions_pdf.prediction == predictions_pdf.fell).mean() > 0.8
    assert study.last.model.fitted.coefficients[0] < 0


def test_rejects_target_used_as_predictor(history):
    with pytest.raises(ValueError, match="predictor"):
        PanelDataset.staged(history.rows, ["signal"], target="signal")


@pytest.mark.parametrize("label", [0, 1])
def test_class_without_training_rows_is_never_predicted(history, label):
    single_class_dataset = PanelDataset(
        history.rows.where(f"went_up = {label}"), history.predictors
    )
    predictions_df = (
        NearestMedian()
        .fit(single_class_dataset.everything())
        .predict(history.everything().rows)
    )
    assert {row.prediction for row in predictions_df.collect()} == {label}
