"""Walk-forward backtests that fit a new model per fold, using no data from its test period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthcast.concurrency import map_concurrently, run_concurrently
from hearthcast.functions.numeric import finite_or_null
from hearthcast.models.base import Classifier, Model, fit_per_training_set
from hearthcast.models.history import Fold, PanelDataset
from hearthcast.operators.imputation import impute_with_values
from hearthcast.operators.joins import union_all
from hearthcast.operators.medians import compute_column_medians
from hearthcast.settings import LABEL, PREDICTORS, ROW_KEY

_RESULT_TYPES = {
    "fold": "int",
    "fold_start": "date",
    "n_train": "bigint",
    "train_last_date": "date",
    "p_up": "double",
    "prediction": "int",
}

# With at least this many test rows, optimizing a fold's model for scoring is worth the extra jobs.
_LARGE_ROW_THRESHOLD = 200_000


@dataclass(frozen=True)
class FittedFold:
    """A fold with its fitted model and its test rows, with null predictors imputed."""

    fold: Fold
    model: Model
    test_rows: DataFrame

    def predictions(self, *model_columns: str) -> DataFrame:
        """Return a prediction for each test row, plus the requested model-specific columns."""
        fold_metadata = {
            "fold_start": lit(self.fold.test_first_date),
            "n_train": lit(self.fold.n_train).cast("bigint"),
            "train_last_date": lit(self.fold.train_last_date),
        }
        model = (
            self.model.for_many_rows()
            if self.fold.n_test >= _LARGE_ROW_THRESHOLD
            else self.model
        )
        predictions_df = model.predict(self.test_rows).withColumns(fold_metadata)
        return predictions_df.select(*ROW_KEY, LABEL, *_RESULT_TYPES, *model_columns)


@dataclass(frozen=True)
class Backtest:
    """The fitted folds of a panel dataset, in chronological order."""

    history: PanelDataset
    fitted: Sequence[FittedFold]

    @property
    def last(self) -> FittedFold | None:
        """The most recent fitted fold, or None if no fold could be fitted."""
        return self.fitted[-1] if self.fitted else None

    def predictions(self, *model_columns: str) -> DataFrame:
        """Return predictions for all folds. ``model_columns`` are extra numeric model outputs."""
        if self.fitted:
            fold_dfs = map_concurrently(
                self.history.spark,
                lambda fold: fold.predictions(*model_columns),
                self.fitted,
            )
            return union_all(fold_dfs)
        column_types = _RESULT_TYPES | dict.fromkeys(model_columns, "double")
        null_columns = (
            lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
        )
        return self.history.rows.limit(0).select(*ROW_KEY, LABEL, *null_columns)


def run_backtest(
    dataset: PanelDataset, classifier: Classifier, folds: Sequence[Fold] | None = None
) -> Backtest:
    """Fit ``classifier`` on each fold (all by default), skipping folds without training rows."""
    folds = [
        fold for fold in (dataset.folds() if folds is None else folds) if fold.n_train
    ]
    models, imputed_df = run_concurrently(
        dataset.spark,
        lambda: fit_per_training_set(
            classifier, [dataset.training_set(fold) for fold in folds]
        ),
        lambda: dataset.filled_test_rows(folds),
    )
    test_dfs = (imputed_df.filter(fold.is_tested()) for fold in folds)
    return Backtest(dataset, list(map(FittedFold, folds, models, test_dfs)))


def fit_and_predict(
    classifier: Classifier,
    train_df: DataFrame,
    test_df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
) -> tuple[DataFrame, Model]:
    """Fit on a custom train/test split and return predictions for all test rows, and the model.

    NaN and infinite predictor values are treated as missing.
    """
    finite_columns = {name: finite_or_null(name) for name in predictors}
    training_set = PanelDataset(
        train_df.withColumns(finite_columns), tuple(predictors)
    ).everything()
    if not training_set.n_rows:
        raise ValueError("no training row has a label and all predictors")
    model = classifier.fit(training_set)
    medians = compute_column_medians(training_set.rows, predictors)
    return (
        model.predict(
            impute_with_values(test_df.withColumns(finite_columns), predictors, medians)
        ),
        model,
    )
