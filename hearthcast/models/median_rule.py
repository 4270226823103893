"""A single-predictor baseline that also serves as an example of a custom classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from hearthcast.concurrency import map_concurrently
from hearthcast.functions.columns import quoted
from hearthcast.models.base import Classifier, Model, TrainingSet
from hearthcast.operators.medians import compute_table_medians
from hearthcast.settings import LABEL


def _at_or_below_cut_sql(feature: str, cut_point: float) -> str:
    return f"{quoted(feature)} <= {cut_point!r}D"


@dataclass(frozen=True)
class MedianRuleModel(Model):
    """Predicts ``p_low`` at or below the cut point, else ``p_high``. Adds a ``cut_point`` column."""

    feature: str
    cut_point: float
    p_low: float
    p_high: float

    def transform(self, df: DataFrame, output_col: str = "p_up") -> DataFrame:
        return df.withColumns(
            {"cut_point": lit(self.cut_point), output_col: expr(self._rule())}
        )

    @classmethod
    def transform_many(
        cls, models: Sequence[MedianRuleModel], df: DataFrame, output_col: str
    ) -> DataFrame:
        return df.withColumn(
            output_col, array(*(expr(model._rule()) for model in models))
        )

    def _rule(self) -> str:
        return f"if({_at_or_below_cut_sql(self.feature, self.cut_point)}, {self.p_low!r}D, {self.p_high!r}D)"


@dataclass(frozen=True)
class MedianRule(Classifier):
    """Split one predictor at its training median and predict each side's positive-label rate.

    A side with no training rows falls back to the overall positive rate.
    """

    feature: str = "price_52w_return"

    def fit(self, training_set: TrainingSet) -> MedianRuleModel:
        return self.fit_many([self], [training_set])[0][0]

    @classmethod
    def fit_many(
        cls, candidates: Sequence[MedianRule], training_sets: Sequence[TrainingSet]
    ) -> list[Sequence[MedianRuleModel]]:
        features = list(dict.fromkeys(candidate.feature for candidate in candidates))
        train_dfs = [training_set.rows for training_set in training_sets]

        def fit_all(df: DataFrame, medians: dict[str, float]) -> list[MedianRuleModel]:
            rate_exprs = [
                expr(
                    f"array(avg({LABEL}) FILTER (WHERE {is_low}),"
                    f" coalesce(avg({LABEL}) FILTER (WHERE NOT {is_low}), avg({LABEL})))"
                )
                for is_low in (
                    _at_or_below_cut_sql(name, medians[name]) for name in features
                )
            ]
            positive_rates = dict(zip(features, df.agg(*rate_exprs).first()))
            return [
                MedianRuleModel(
                    rule.feature, medians[rule.feature], *positive_rates[rule.feature]
                )
                for rule in candidates
            ]

        pairs = zip(train_dfs, compute_table_medians(train_dfs, features))
        return map_concurrently(
            train_dfs[0].sparkSession, lambda pair: fit_all(*pair), pairs
        )
