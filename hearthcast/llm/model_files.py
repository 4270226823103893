"""Persist fitted classifiers as single-row Parquet tables, so one model can score many corpora."""

from __future__ import annotations

import json
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from hearthcast.sources.schemas import SourceError, create_small_df

_MODEL_SCHEMA = "kind string, facts string, shape array<int>, numbers array<float>"


def save_model(
    spark: SparkSession,
    path: str,
    model_cls: type,
    metadata: dict[str, Any],
    weights: np.ndarray,
) -> None:
    """Save JSON-serialisable metadata and a float32 weight array. ``path`` must not exist yet."""
    row = (model_cls.__name__, json.dumps(metadata), weights.shape, weights.ravel())
    create_small_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def load_model(
    spark: SparkSession, path: str, model_cls: type
) -> tuple[dict[str, Any], np.ndarray]:
    """Load the metadata and weights that :func:`save_model` wrote for a ``model_cls`` model."""
    table = spark.read.schema(_MODEL_SCHEMA).parquet(path).limit(2).toArrow()
    if table["kind"].to_pylist() != [model_cls.__name__]:
        raise SourceError(f"{path} holds no {model_cls.__name__}")
    metadata, shape, weights = (
        table[name][0] for name in ("facts", "shape", "numbers")
    )
    return json.loads(metadata.as_py()), weights.values.to_numpy().reshape(
        shape.as_py()
    )
