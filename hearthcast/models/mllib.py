"""Reproducible training of MLlib estimators, and model wrappers that score inside the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit, try_divide, when

from hearthcast.concurrency import InFlightTracker
from hearthcast.functions.columns import double_array
from hearthcast.models.base import Classifier, Model, TrainingSet
from hearthcast.models.trees import MAX_NODES, TreeEnsemble, TreeModel, check_node_count
from hearthcast.settings import LABEL, ROW_KEY
from hearthcast.sources import storage

# Declare both classes, or a single-class training set could produce a single-class model.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Small training sets use one task per 10,000 rows, up to eight; large ones use one per 250,000.
_SMALL_FIT_TASKS = 8
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 250_000

# MLlib caches the training rows (for a forest, with an extra value per tree) and spills to disk
# when memory is full, so another fit starts only while the active fits leave a core idle.
_ACTIVE_FITS = InFlightTracker()
_CACHE_FRACTION = 0.75


class _FitResources(NamedTuple):
    """Cluster resources required by one fit."""

    n_rows: int
    n_tasks: int
    cached_bytes: int


def feature_vector(predictors: tuple[str, ...]) -> Column:
    """Assemble the predictors into MLlib's ``features`` vector column."""
    return array_to_vector(double_array(predictors)).alias("features")


def arranged(train: TrainingSet) -> DataFrame:
    """Repartition and sort the training rows deterministically.

    MLlib samples by partition and row position. A deterministic layout makes the model
    independent of input order, cluster configuration and task retries.
    """
    storage.enable_checkpoints(train.rows.sparkSession)
    partitioned_df = train.rows.repartition(_n_tasks(train), *ROW_KEY)
    return partitioned_df.sortWithinPartitions("obs_date", "region_id")


def _n_tasks(train: TrainingSet) -> int:
    return max(
        min(_SMALL_FIT_TASKS, math.ceil(train.n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(train.n_rows / _MAX_ROWS_PER_TASK),
    )


def fit_estimator(
    estimator: Estimator, train: TrainingSet, up_weight: float = 1.0
) -> Transformer:
    """Run one distributed fit, weighting positive rows by ``up_weight`` and all others by 1.

    Logistic regression only sums over the rows, so it skips the shuffle for large training sets.
    Tree estimators scan their input three times before training, so other large sets are cached
    after sorting. That cache is memory-only and is evicted when MLlib's own cache needs the space.
    """
    is_large = train.n_rows > _MAX_ROWS_PER_TASK
    skip_shuffle = is_large and isinstance(estimator, LogisticRegression)
    rows = train.rows.coalesce(_n_tasks(train)) if skip_shuffle else arranged(train)
    examples_df = rows.select(
        feature_vector(train.predictors),
        col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        when(col(LABEL) == 1, float(up_weight)).otherwise(1.0).alias("weight"),
    )
    weight_params = (
        {} if up_weight == 1 else {estimator.getParam("weightCol"): "weight"}
    )
    with _acquire_fit_slot(estimator, train), storage.shuffled_once(
        examples_df
    ) as train_df:
        if skip_shuffle or not is_large:
            return estimator.fit(train_df, weight_params)
        with storage.cached(train_df, StorageLevel.MEMORY_ONLY):
            return estimator.fit(train_df, weight_params)


def _acquire_fit_slot(
    estimator: Estimator, train: TrainingSet
) -> AbstractContextManager:
    """Return a context manager that blocks until the cluster has capacity for this fit.

    Unless the task count is a multiple of the core count, each pass ends with idle cores. Another
    fit may use them, provided the cached rows of all fits still fit in memory.
    """
    spark = train.rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    required = _FitResources(
        train.n_rows,
        _n_tasks(train),
        train.n_rows * _estimate_bytes_per_row(estimator, train),
    )
    spare_bytes = (
        _CACHE_FRACTION * storage.get_cache_capacity(spark) - required.cached_bytes
    )

    def has_capacity(active_fits: Sequence[_FitResources]) -> bool:
        if sum(fit.n_rows for fit in active_fits) < n_cores * _MAX_ROWS_PER_TASK:
            return True
        has_idle_cores = sum(fit.n_tasks for fit in active_fits) % n_cores > 0
        return (
            has_idle_cores
            and sum(fit.cached_bytes for fit in active_fits) <= spare_bytes
        )

    return _ACTIVE_FITS.adding(required, has_capacity)


def _estimate_bytes_per_row(estimator: Estimator, train: TrainingSet) -> int:
    """Estimate how many bytes MLlib caches per training row."""
    if not isinstance(estimator, RandomForestClassifier):
        return 150 + 8 * len(train.predictors)
    values_per_tree = 3 if estimator.getCacheNodeIds() else 1
    return 100 + 4 * (len(train.predictors) + values_per_tree * estimator.getNumTrees())


@dataclass(frozen=True)
class MLlibModel(Model):
    """A fitted MLlib model and its predictors. Outputs the prediction if it has no probability."""

    fitted: Transformer
    predictors: tuple[str, ...]
    spark: SparkSession

    def transform(self, rows: DataFrame, output: str = "p_up") -> DataFrame:
        scored_df = self.fitted.transform(
            rows.select("*", feature_vector(self.predictors))
        )
        score_col = col("prediction")
        if self.fitted.hasParam("probabilityCol"):
            score_col = vector_to_array(col("probability"))[1]
        return scored_df.select(*rows.columns, score_col.alias(output))

    def save(self, spark: SparkSession, folder: str) -> None:
        PipelineModel([self.fitted]).write().overwrite().save(f"{folder}/mllib")
        storage.write_json(
            spark, f"{folder}/model.json", {"predictors": self.predictors}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MLlibModel:
        (fitted,) = PipelineModel.load(f"{folder}/mllib").stages
        predictors = storage.read_json(spark, f"{folder}/model.json")["predictors"]
        return cls(fitted, tuple(predictors), spark)


@dataclass(frozen=True)
class MLlibTreeEnsemble(MLlibModel, TreeEnsemble):
    """A fitted MLlib random forest or GBT model. Its nodes are exported from the JVM lazily."""

    def transform_swapped(
        self, rows: DataFrame, predictors: tuple[str, ...]
    ) -> DataFrame:
        return self.tree_model.transform_swapped(rows, predictors)

    def for_many_rows(self) -> TreeEnsemble:
        """Return the node-table model for bulk scoring, or ``self`` if it is unsuitable.

        It is unsuitable if there are too many nodes or a tree sampled no rows, because MLlib
        excludes such a tree from the vote.
        """
        if self.fitted.totalNumNodes > MAX_NODES:
            return self
        trees = self.tree_model.trees()
        return self.tree_model if trees.size[trees.roots].all() else self

    @cached_property
    def tree_model(self) -> TreeModel:
        """The node table read from the saved model. Empty trees get the other roots' mean value."""
        check_node_count(self.fitted.totalNumNodes)
        boosted = isinstance(self.fitted, GBTClassificationModel)
        with storage.scratch_folder(self.spark, "ensemble") as folder:
            self.fitted.save(f"{folder}/model")
            saved_df = self.spark.read.parquet(f"{folder}/model/data").select(
                "treeID", "nodeData.*"
            )
            threshold = coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0))
            nodes = saved_df.select(
                col("treeID").alias("tree"),
                col("id").alias("node"),
                col("split.featureIndex").alias("feature"),
                threshold.alias("threshold"),
                col("leftChild").alias("left"),
                col("rightChild").alias("right"),
                (self._log_odds() if boosted else _positive_class_probability()).alias(
                    "value"
                ),
                col("rawCount").cast("double").alias("size"),
                greatest("gain", lit(0.0)).alias("gain"),
            ).toArrow()
        prior = pc.mean(nodes.filter(pc.field("node") == 0)["value"])
        values = nodes["value"].fill_null(prior)
        nodes = nodes.set_column(nodes.column_names.index("value"), "value", values)
        return TreeModel.share(self.spark, [nodes], self.predictors, boosted)[0]

    def _log_odds(self) -> Column:
        """Convert GBT predictions from half log-odds to log-odds. The first tree has weight 1."""
        tree_weight = when(col("treeID") == 0, 1.0).otherwise(self.fitted.getStepSize())
        return 2 * tree_weight * col("prediction")


def _positive_class_probability() -> Column:
    class_counts = col("impurityStats")
    return try_divide(class_counts[1], class_counts[0] + class_counts[1])


@dataclass(frozen=True, repr=False)
class MLlibClassifier(Classifier):
    """Adapter for any MLlib classifier, probabilistic or not, that uses default column names."""

    estimator: Estimator
    up_weight: float = 1.0

    def fit(self, train: TrainingSet) -> MLlibModel:
        fitted = fit_estimator(self.estimator.copy(), train, self.up_weight)
        return MLlibModel(fitted, train.predictors, train.rows.sparkSession)

    def settings(self) -> dict[str, object]:
        params = sorted(
            (p.name, value) for p, value in self.estimator.extractParamMap().items()
        )
        return dict(params) | {"up_weight": self.up_weight}

    def __repr__(self) -> str:
        return f"{type(self.estimator).__name__}({self.settings()})"
