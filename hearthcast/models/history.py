"""Panel datasets for model training and testing, and their time-based splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from hearthcast.functions.columns import all_not_null, quoted
from hearthcast.models.base import TrainingSet
from hearthcast.operators.folds import (
    summarize_folds,
    is_trainable,
    summarize_tuning_splits,
)
from hearthcast.operators.imputation import impute_with_values
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.operators.medians import compute_group_medians
from hearthcast.settings import LABEL, PREDICTORS, ROW_KEY, BacktestSchedule
from hearthcast.sources.schemas import create_small_df
from hearthcast.sources.storage import stage_to_disk


@dataclass(frozen=True, order=True)
class Fold:
    """A test period and the preceding training period, as date ranges to allow data skipping."""

    number: int
    train_last_date: date | None
    test_first_date: date
    test_last_date: date
    n_train: int
    n_up: int
    n_test: int

    def is_tested(self) -> Column:
        """Return a predicate that matches rows dated within the test period."""
        return col("obs_date").between(self.test_first_date, self.test_last_date)


def fold_number(folds: Sequence[Fold]) -> Column:
    """Return the number of the fold whose test period contains the row's date, or null."""
    fold_cases = (when(fold.is_tested(), fold.number) for fold in folds)
    return coalesce(*fold_cases, lit(None).cast("int"))


@dataclass(frozen=True)
class PanelDataset:
    """Label and predictor data with one row per region and date, plus its backtest schedule."""

    rows: DataFrame
    predictors: tuple[str, ...] = PREDICTORS
    schedule: BacktestSchedule = BacktestSchedule()

    @classmethod
    def staged(
        cls,
        df: DataFrame,
        predictors: Sequence[str] = PREDICTORS,
        schedule: BacktestSchedule = BacktestSchedule(),
        target: str = LABEL,
    ) -> PanelDataset:
        """Stage the data to disk, sorted by date within partitions, as every fit reads a date range.

        ``target`` can be any nullable 0/1 column. It becomes the dataset's label column.
        """
        if {target, LABEL} & set(predictors):
            raise ValueError(f"neither {target} nor {LABEL} can be a predictor")
        label = col(target).cast("int").alias(LABEL)
        sorted_df = df.select(*ROW_KEY, label, *predictors).sortWithinPartitions(
            "obs_date"
        )
        return cls(stage_to_disk(sorted_df, "history"), tuple(predictors), schedule)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    def using(self, predictors: Sequence[str]) -> PanelDataset:
        """Return a dataset with the same rows and schedule that uses only the given predictors."""
        return replace(self, predictors=tuple(predictors))

    def since_first_complete(self) -> PanelDataset:
        """Drop rows before the first date on which any region has all predictors non-null."""
        start_date = (
            self.rows.filter(all_not_null(self.predictors))
            .agg(F.min("obs_date"))
            .first()[0]
        )
        return replace(self, rows=self.rows.filter(col("obs_date") >= lit(start_date)))

    def folds(self) -> list[Fold]:
        """The walk-forward folds in time order, including any that have no training rows."""
        return _collect_folds(
            summarize_folds(self.rows, self.predictors, self.schedule)
        )

    def splits(self) -> list[Fold]:
        """Return tuning splits in chronological order, or an empty list if any lacks training rows."""
        splits = _collect_folds(
            summarize_tuning_splits(self.rows, self.predictors, self.schedule)
        )
        return splits if all(split.n_train for split in splits) else []

    def training_set(self, fold: Fold) -> TrainingSet:
        """Return the labelled rows with no null predictors in the fold's training period."""
        in_train_period = col("obs_date") <= lit(fold.train_last_date)
        train_df = self.rows.filter(in_train_period & is_trainable(self.predictors))
        return TrainingSet(train_df, self.predictors, fold.n_train)

    def everything(self) -> TrainingSet:
        """Return a training set of all labelled rows with no null predictors."""
        train_df = self.rows.filter(is_trainable(self.predictors))
        return TrainingSet(train_df, self.predictors, train_df.count())

    def test_rows(self, folds: Sequence[Fold]) -> DataFrame:
        """Return all rows in the test periods of consecutive folds, without imputation."""
        if not folds:
            return self.rows.limit(0)
        in_test_period = col("obs_date").between(
            folds[0].test_first_date, folds[-1].test_last_date
        )
        return self.rows.filter(in_test_period)

    def by_first_fold(self, folds: Sequence[Fold]) -> DataFrame:
        """Return all training rows, with ``group_no`` as the index of the first fold to use each."""
        trainable_folds = [fold for fold in folds if fold.n_train]
        after_cutoff_flags = (
            col("obs_date") > fold.train_last_date for fold in trainable_folds
        )
        first_fold_index = lit(len(folds) - len(trainable_folds)) + sum(
            flag.cast("int") for flag in after_cutoff_flags
        )
        train_df = (
            self.training_set(trainable_folds[-1]).rows
            if trainable_folds
            else self.rows.limit(0)
        )
        return train_df.withColumn("group_no", first_fold_index)

    def training_medians(
        self, folds: Sequence[Fold], predictors: Sequence[str]
    ) -> list[dict[str, float]]:
        """Compute each fold's training medians for ``predictors``, sharing scans across folds."""
        return compute_group_medians(
            self.by_first_fold(folds), len(folds), predictors, nested=True
        )

    def filled_test_rows(self, folds: Sequence[Fold]) -> DataFrame:
        """Return test rows with their ``fold``, imputing nulls with that fold's training medians."""
        test_df = self.test_rows(folds).withColumn("fold", fold_number(folds))
        cols_with_nulls = self._predictors_with_gaps(test_df)
        fold_medians = zip(folds, self.training_medians(folds, cols_with_nulls))
        medians_df = create_small_df(
            self.spark,
            (
                (fold.number, list(map(medians.get, cols_with_nulls)))
                for fold, medians in fold_medians
            ),
            "fold int, medians array<double>",
        )
        fill_values = {
            name: expr(f"medians[{i}]") for i, name in enumerate(cols_with_nulls)
        }
        joined_df = test_df.join(broadcast_if_small(medians_df, len(folds)), "fold")
        return impute_with_values(joined_df, self.predictors, fill_values).drop(
            "medians"
        )

    def _predictors_with_gaps(self, df: DataFrame) -> list[str]:
        counts_df = df.selectExpr(
            "count(*)", *(f"count({quoted(c)})" for c in self.predictors)
        )
        n_rows, *non_null_counts = counts_df.first()
        return [
            name
            for name, count in zip(self.predictors, non_null_counts)
            if count < n_rows
        ]


def _collect_folds(summary_df: DataFrame) -> list[Fold]:
    folds_df = summary_df.withColumnRenamed("fold", "number").select(
        *(f.name for f in fields(Fold))
    )
    return sorted(Fold(*row) for row in folds_df.collect())
