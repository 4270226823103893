"""Nearest-median classifier, which also serves as an example of adding a hard-label classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthcast.models.base import Classifier, HardLabelModel, TrainingSet
from hearthcast.operators.medians import compute_table_medians
from hearthcast.settings import LABEL


@dataclass(frozen=True)
class NearestMedianModel(HardLabelModel):
    """Per-class predictor medians. A class with no training rows has none and is not predicted."""

    medians_0: Mapping[str, float]
    medians_1: Mapping[str, float]
    distance_power: int

    def classify(self) -> Column:
        if not (self.medians_0 and self.medians_1):
            return lit(bool(self.medians_1))
        return self._distance(self.medians_1) < self._distance(self.medians_0)

    def _distance(self, medians: Mapping[str, float]) -> Column:
        return sum(
            F.abs(col(name) - median) ** self.distance_power
            for name, median in medians.items()
        )


@dataclass(frozen=True)
class NearestMedian(Classifier):
    """Predict the class whose training medians are closest, breaking ties in favor of class 0.

    Distance is the sum of the predictors' absolute differences, each raised to ``distance_power``.
    """

    distance_power: int = 1

    def fit(self, train: TrainingSet) -> NearestMedianModel:
        return self.fit_many([self], [train])[0][0]

    @classmethod
    def fit_many(
        cls, candidates: Sequence[NearestMedian], training_sets: Sequence[TrainingSet]
    ) -> list[Sequence[NearestMedianModel]]:
        class_dfs = [
            train.rows.filter(col(LABEL) == label)
            for train in training_sets
            for label in (0, 1)
        ]
        return [
            [
                NearestMedianModel(*medians, candidate.distance_power)
                for candidate in candidates
            ]
            for medians in batched(
                compute_table_medians(class_dfs, training_sets[0].predictors), 2
            )
        ]
