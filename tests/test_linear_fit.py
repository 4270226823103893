"""Test that logistic regression fits large training sets without repartitioning them."""

from pyspark.ml.classification import LogisticRegression
from pytest import approx

from hearthcast.models import mllib
from hearthcast.settings import LABEL


def test_logistic_regression_coefficients_match_without_shuffle(history, monkeypatch):
    train = history.everything()
    estimator = LogisticRegression(regParam=0.1)
    repartitioned_df = mllib.arranged(train).select(
        mllib.feature_vector(train.predictors), LABEL
    )
    expected = estimator.fit(repartitioned_df.withColumnRenamed(LABEL, "label"))
    monkeypatch.setattr(mllib, "_MAX_ROWS_PER_TASK", 200)
    monkeypatch.delattr(mllib, "arranged")
    actual = mllib.MLlibClassifier(estimator).fit(train).fitted
    assert list(actual.coefficients) == approx(list(expected.coefficients), abs=1e-9)
