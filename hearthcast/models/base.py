"""Classifier and model interfaces used by backtests and grid searches."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, xxhash64

from hearthcast.concurrency import map_concurrently
from hearthcast.functions.columns import quoted
from hearthcast.functions.numeric import predict_direction
from hearthcast.settings import ROW_KEY
from hearthcast.sources import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """``n_rows`` training rows with ``region_id``, ``obs_date``, the label and all predictors."""

    rows: DataFrame
    predictors: tuple[str, ...]
    n_rows: int

    def sample(self, max_rows: int | None, seed: int) -> TrainingSet:
        """Sample the ``max_rows`` rows with the lowest seeded key hash, or all rows if None."""
        if max_rows is None or self.n_rows <= max_rows:
            return self
        key_hash = xxhash64(lit(seed), *ROW_KEY)
        # Prefilter to a few times the sample size so each task need not return a full top-k.
        fraction = min(1.0, (2 * max_rows + 1000) / self.n_rows)
        prefiltered_df = self.rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        return TrainingSet(
            prefiltered_df.orderBy(key_hash, *ROW_KEY).limit(max_rows),
            self.predictors,
            max_rows,
        )


class Model(ABC):
    """A fitted classifier. If ``ties_up`` is set, a probability of exactly 0.5 predicts a rise."""

    ties_up = False

    @abstractmethod
    def transform(self, df: DataFrame, output_col: str = "p_up") -> DataFrame:
        """Add a column with the probability of a rise. Predictors must be non-null."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_up`` and the ``prediction`` derived from it."""
        return self.transform(df).withColumn(
            "prediction", predict_direction(ties_up=self.ties_up)
        )

    def for_many_rows(self) -> Model:
        """Return an equivalent model optimized for bulk scoring, which may be slow to build."""
        return self

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one. Override if it is not JSON-serializable."""
        try:
            storage.write_json(spark, f"{folder}/model.json", vars(self))
        except TypeError as error:
            log.warning("%s is not stored: %s", type(self).__name__, error)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        """Load a model of this class written by :meth:`save`."""
        return cls(**storage.read_json(spark, f"{folder}/model.json"))

    @classmethod
    def transform_many(
        cls, models: Sequence[Model], df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add an array column of each model's probability. Override to share work across models."""
        probability_cols = [f"{output_col}_{i}" for i in range(len(models))]
        for model, name in zip(models, probability_cols):
            df = model.transform(df, name)
        return df.withColumn(output_col, array(*probability_cols)).drop(
            *probability_cols
        )

    def transform_swapped(self, df: DataFrame, predictors: Sequence[str]) -> DataFrame:
        """Score each row once per predictor, replacing only that predictor with a donor row's value.

        ``df`` holds the predictors in two arrays, ``own`` and ``donor``. The result adds ``p_up``
        and ``swapped``: the 1-based index of the replaced predictor, or 0 for the unmodified row.
        """
        predictor_exprs = (
            f"if(swapped = {i + 1}, donor[{i}], own[{i}]) AS {quoted(name)}"
            for i, name in enumerate(predictors)
        )
        exploded_df = df.withColumn(
            "swapped", expr(f"explode(sequence(0, {len(predictors)}))")
        )
        scored_df = self.transform(exploded_df.selectExpr("*", *predictor_exprs))
        return scored_df.select(*df.columns, "swapped", "p_up")


class HardLabelModel(Model):
    """A fitted classifier that outputs only a class label, which is used as the probability."""

    @abstractmethod
    def classify(self) -> Column:
        """Return the predicted class as a 0/1 or boolean column. Predictors must be non-null."""

    def transform(self, df: DataFrame, output_col: str = "p_up") -> DataFrame:
        return df.withColumn(output_col, self.classify().cast("double"))


class Classifier(ABC):
    """A learning algorithm and its hyperparameters.

    Its ``repr`` must include the hyperparameters, as a dataclass's does, because resumable
    backtests use it to identify their checkpoints.
    """

    @abstractmethod
    def fit(self, training_set: TrainingSet) -> Model:
        """Fit a model that predicts the label from the predictors."""

    def settings(self) -> dict[str, object]:
        """Return the hyperparameters by name, for reporting."""
        return dict(vars(self))

    @classmethod
    def fit_many(
        cls, candidates: Sequence[Classifier], training_sets: Sequence[TrainingSet]
    ) -> list[Sequence[Model]]:
        """Return one model per candidate for each training set. Override to share work across fits."""
        return fit_candidates(candidates, training_sets)


def fit_candidates(
    candidates: Sequence[Classifier], training_sets: Sequence[TrainingSet]
) -> list[Sequence[Model]]:
    """Fit every candidate on every training set concurrently."""
    spark = training_sets[0].rows.sparkSession
    pairs = product(training_sets, candidates)
    models = map_concurrently(spark, lambda pair: pair[1].fit(pair[0]), pairs)
    return list(batched(models, len(candidates)))


def fit_per_training_set(
    classifier: Classifier, training_sets: Sequence[TrainingSet]
) -> list[Model]:
    """Fit a separate model on each training set."""
    if not training_sets:
        return []
    return [model for (model,) in classifier.fit_many([classifier], training_sets)]
