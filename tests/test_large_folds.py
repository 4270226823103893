"""Test that large folds are scored directly from the tree nodes and match MLlib's predictions."""

from dataclasses import replace

from pytest import approx

from hearthcast.models.backtest import run_backtest
from hearthcast.models.forest import RandomForest
from hearthcast.models.mllib import MLlibModel
from tests.support import collect_columns_by_week

FOREST = RandomForest(n_trees=20, max_depth=3)


def test_large_fold_predictions_match_without_mllib_transform(history, monkeypatch):
    small_fold = run_backtest(history, FOREST, history.folds()[-1:]).last
    expected = collect_columns_by_week(small_fold.predictions())
    monkeypatch.setattr(MLlibModel, "transform", None)
    actual = collect_columns_by_week(
        replace(small_fold, fold=replace(small_fold.fold, n_test=10**6)).predictions()
    )
    assert actual.pop("p_up") == approx(expected.pop("p_up"), abs=1e-14)
    assert actual == expected


def test_forest_with_empty_tree_falls_back_to_mllib_scoring(history):
    model = FOREST.fit(history.everything().sample(1, seed=1))
    assert model.for_many_rows() is model
