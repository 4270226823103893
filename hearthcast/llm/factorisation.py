"""A factorisation machine with logistic loss (Rendle, 2010), trained by parameter mixing.

Each feature has a linear weight and a latent vector, and each pair of features contributes the dot
product of their vectors. The pairwise terms add up to half of (the square of the sum minus the sum
of the squares), so scoring a row is linear rather than quadratic in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthcast.arrays import matrix_to_list_array, list_array_to_matrix
from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.llm.batches import lengths_to_offsets

# A sparse feature vector, which must have at least one entry.
FEATURES_TYPE = "array<struct<index int, value float>>"


def predict_margins(parameters: np.ndarray, rows: pa.ListArray) -> np.ndarray:
    """Return each row's log-odds. ``parameters`` has a row of weights, then one row per factor."""
    starts, indices, values = _unpack_sparse_rows(rows)
    return _forward(parameters[:, indices] * values, starts)[0]


def predict_probabilities(parameters: np.ndarray, rows: pa.ListArray) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _sigmoid(predict_margins(parameters, rows).astype(float))


def loss_gradient(
    parameters: np.ndarray, rows: pa.ListArray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss over the rows."""
    starts, indices, values = _unpack_sparse_rows(rows)
    terms = parameters[:, indices] * values
    margin, sums = _forward(terms, starts)
    row_idx = rows.value_parent_indices().to_numpy()
    entry_grads = sums[:, row_idx] - terms
    entry_grads[0] = 1
    entry_grads *= values * ((_sigmoid(margin) - labels) / len(rows))[row_idx]
    return np.stack(
        [np.bincount(indices, grad, parameters.shape[1]) for grad in entry_grads]
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Trains a factorisation machine with ``rank`` latent factors.

    Examples are hash-partitioned into shards of about ``part_rows`` rows. In each of ``n_mixes``
    rounds, ``n_steps`` Adam steps are run on every shard and the resulting parameters are averaged.
    Shard assignment and ordering depend only on the ids, so the model is deterministic across
    cluster configurations and task retries.
    """

    rank: int = 8
    part_rows: int = 4096
    n_mixes: int = 3
    n_steps: int = 60
    batch_rows: int = 64
    learning_rate: float = 0.03
    l2: float = 1e-4
    seed: int = 0

    def fit(self, examples: DataFrame, n_rows: int, n_features: int) -> np.ndarray:
        """Fit the parameters on ``n_rows`` rows of ``doc_id``, ``features`` and ``label``.

        Returns all zeros if there are no rows.
        """
        parameters = np.zeros((1 + self.rank, n_features), np.float32)
        if not n_rows:
            return parameters
        parameters[1:] = np.random.default_rng(self.seed).normal(
            0, 0.01, parameters[1:].shape
        )
        n_shards = math.ceil(n_rows / self.part_rows)
        shards = (
            examples.withColumn(
                "part", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
            )
            .repartitionById(
                min(n_shards, get_shuffle_partitions(examples.sparkSession)), "part"
            )
            .groupBy("part")
        )
        for round_idx in range(self.n_mixes):

            def train_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
                shard_parameters = self._descend(
                    parameters, shard.sort_by("doc_id"), round_idx
                ).reshape(1, -1)
                return pa.table(
                    {
                        "part": pa.array(key),
                        "parameters": matrix_to_list_array(shard_parameters),
                    }
                )

            results = shards.applyInArrow(
                train_shard, "part int, parameters array<float>"
            ).toArrow()
            mean_parameters = list_array_to_matrix(
                results.sort_by("part")["parameters"]
            ).mean(axis=0)
            parameters = mean_parameters.reshape(parameters.shape)
        return parameters

    def _descend(
        self, initial: np.ndarray, shard: pa.Table, round_idx: int
    ) -> np.ndarray:
        rows = shard["features"].combine_chunks()
        labels = shard["label"].to_numpy()
        rng = np.random.default_rng([self.seed, round_idx])
        batches = np.resize(rng.permutation(len(rows)), (self.n_steps, self.batch_rows))
        parameters = initial.copy()
        first_moment = np.zeros_like(initial)
        second_moment = np.zeros_like(initial)
        for step, batch in enumerate(batches, start=1):
            gradient = self.l2 * parameters
            gradient += loss_gradient(parameters, rows.take(batch), labels[batch])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = self.learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
        return parameters


def _unpack_sparse_rows(
    rows: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = (field.to_numpy() for field in rows.flatten().flatten())
    return lengths_to_offsets(rows.value_lengths().to_numpy())[:-1], indices, values


def _forward(terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = np.add.reduceat(terms, starts, axis=1)
    sum_of_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), starts)
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, sums


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
