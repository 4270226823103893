"""Random forests pooled across all regions, fitted with MLlib regardless of data size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier

from hearthcast.models.base import Classifier, TrainingSet, fit_candidates
from hearthcast.models.mllib import MLlibTreeEnsemble, fit_estimator
from hearthcast.models.trees import TreeEnsemble
from hearthcast.settings import MODEL_SEED

# Default hyperparameter grid for tuning.
FOREST_GRID = {
    "n_trees": (200, 400),
    "min_split": (5, 10, 20),
    "min_leaf": (1, 2),
    "max_features": ("sqrt", "log2"),
}

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30

# Unless node IDs are cached, MLlib sends all trees to every task at each level. Caching stores one
# ID per row and tree, which is worthwhile for deep trees. It does not affect the fitted forest.
_REMEMBER_NODES_FROM_DEPTH = 10

_MAX_FEATURES_RULES = {"sqrt": math.sqrt, "log2": math.log2}


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest classifier and its hyperparameters.

    ``min_split`` is the minimum number of rows to split a node, and ``min_leaf`` the minimum per
    leaf. ``max_features`` is the number of predictors considered per split, or a rule to derive it.

    Trees are fully grown by default, so their size scales with the data. Training is therefore
    limited to ``max_fit_rows`` rows, sampled by a seeded hash. Set it to None to train on all rows,
    and use ``max_depth`` to limit the model size instead.
    """

    n_trees: int = 100
    min_split: int = 2
    min_leaf: int = 1
    max_features: int | str = "sqrt"
    max_depth: int = MAX_TREE_DEPTH
    seed: int = MODEL_SEED
    max_fit_rows: int | None = 1000

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_split, self.min_leaf, self.max_depth) < 1:
            raise ValueError(f"sizes must be positive: {self}")
        if (
            isinstance(self.max_features, str)
            and self.max_features not in _MAX_FEATURES_RULES
        ):
            raise ValueError(
                f"max_features must be a number or one of {list(_MAX_FEATURES_RULES)}"
            )

    def n_tried(self, n_predictors: int) -> int:
        """Return the number of predictors considered per split, rounded down."""
        if isinstance(self.max_features, str):
            return max(1, int(_MAX_FEATURES_RULES[self.max_features](n_predictors)))
        return min(self.max_features, n_predictors)

    def fit(self, training_set: TrainingSet) -> TreeEnsemble:
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=str(self.n_tried(len(training_set.predictors))),
            cacheNodeIds=self.max_depth >= _REMEMBER_NODES_FROM_DEPTH,
            seed=self.seed,
        )
        fitted = fit_estimator(
            estimator, training_set.sample(self.max_fit_rows, self.seed)
        )
        return self._pruned(
            MLlibTreeEnsemble(
                fitted, training_set.predictors, training_set.rows.sparkSession
            )
        )

    @classmethod
    def fit_many(
        cls, candidates: Sequence[RandomForest], training_sets: Sequence[TrainingSet]
    ) -> list[Sequence[TreeEnsemble]]:
        distinct_configs, config_indices = deduplicate_forest_fits(
            candidates, len(training_sets[0].predictors)
        )
        return [
            [
                candidate._pruned(models[i])
                for candidate, i in zip(candidates, config_indices)
            ]
            for models in fit_candidates(distinct_configs, training_sets)
        ]

    def _pruned(self, model: TreeEnsemble) -> TreeEnsemble:
        """Prune nodes with fewer than ``min_split`` rows to leaves, as MLlib lacks this parameter."""
        if self.min_split <= 2 * self.min_leaf:
            return model
        return model.tree_model.cut(self.n_trees, self.min_split)


# Untuned forest used in backtests, trained on all training rows.
SHALLOW_FOREST = RandomForest(max_depth=6, max_fit_rows=None)


def deduplicate_forest_fits(
    candidates: Sequence[RandomForest], n_predictors: int
) -> tuple[list[RandomForest], list[int]]:
    """Return the distinct configurations to fit and each candidate's index into that list.

    ``min_split`` is applied after fitting, so the default grid's 24 candidates need only four fits.
    """
    min_split = min(candidate.min_split for candidate in candidates)
    normalized_configs = [
        replace(
            candidate, min_split=min_split, max_features=candidate.n_tried(n_predictors)
        )
        for candidate in candidates
    ]
    distinct_configs = list(dict.fromkeys(normalized_configs))
    return distinct_configs, [
        distinct_configs.index(config) for config in normalized_configs
    ]
