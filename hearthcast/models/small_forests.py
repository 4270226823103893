"""Batch training of several forests on one small dataset, as needed for per-region tuning.

The trees are identical to those from :func:`grow_forest`. With few rows, each node can store a
weight per row, so one matrix product counts the rows to the left of every candidate split.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthcast.models.growth import N_BINS, Binned, Limits, grow_forest
from hearthcast.models.trees import TreeArrays

# Positive rows get a weight slightly above 1, so a sum of weights packs the row count into its
# integer part and the positive count into its fraction. Both are exact in float32 up to _MAX_ROWS.
_MAX_ROWS = 500
_POSITIVE_LABEL_INCREMENT = 2.0**-9
_NODES_PER_BATCH = 384


class ForestParams(NamedTuple):
    """Hyperparameters for :func:`grow_forest`."""

    n_trees: int
    limits: Limits
    seed: int


class _RandomDraws:
    """A forest's bootstrap samples and feature subsets. They depend on data shape, not values."""

    def __init__(
        self, n_rows: int, n_features: int, n_trees: int, max_features: int, seed: int
    ) -> None:
        self._rng = np.random.default_rng(seed)
        bootstrap_counts = self._rng.multinomial(
            n_rows, np.full(n_rows, 1 / n_rows), size=n_trees
        )
        self.copies = bootstrap_counts.astype(np.min_scalar_type(n_rows))
        self._features = np.arange(n_features, dtype=np.min_scalar_type(n_features))
        self._tried = np.empty((0, max_features), self._features.dtype)

    def tried(self, start: int, stop: int) -> np.ndarray:
        """Return the feature subsets for a range of splittable nodes, indexed in growth order."""
        if stop > len(self._tried):
            permutations = self._rng.permuted(
                np.tile(self._features, (stop - len(self._tried), 1)), axis=1
            )
            self._tried = np.concatenate(
                [self._tried, permutations[:, : self._tried.shape[1]]]
            )
        return self._tried[start:stop]


class SmallForestTrainer:
    """Fits the same forest configurations on successive training sets, caching the random draws."""

    def __init__(self, forest_params: Sequence[ForestParams]) -> None:
        self.recipes = forest_params
        self._lots: dict[tuple, _RandomDraws] = {}

    def span(self, forest_idx: int) -> slice:
        """Return the slice of the fitted trees that belongs to the given forest."""
        start = sum(params.n_trees for params in self.recipes[:forest_idx])
        return slice(start, start + self.recipes[forest_idx].n_trees)

    def grow(self, data: Binned) -> TreeArrays:
        """Fit all forests and return their trees in configuration order."""
        n_rows, n_features = data.bins.shape
        max_features, *other_max_features = {
            params.limits.n_tried for params in self.recipes
        }
        if n_rows > _MAX_ROWS or other_max_features or max_features >= n_features:
            return TreeArrays.of(
                pa.concat_tables(grow_forest(data, *params) for params in self.recipes)
            )
        keys = [
            (n_rows, n_features, params.n_trees, max_features, params.seed)
            for params in self.recipes
        ]
        self._lots |= {key: _RandomDraws(*key) for key in set(keys) - self._lots.keys()}
        return _grow_trees(
            data,
            [self._lots[key] for key in keys],
            [params.limits for params in self.recipes],
        )


def _grow_trees(
    data: Binned, draws: Sequence[_RandomDraws], limits: Sequence[Limits]
) -> TreeArrays:
    max_depth, _, min_leaf, min_split = np.array(limits).T
    goes_left = (data.bins.T[:, :, None] <= np.arange(N_BINS)).astype(
        np.float32, order="C"
    )
    branch_masks = goes_left.transpose(0, 2, 1).reshape(data.edges.size, -1)
    branch_masks = np.concatenate([branch_masks, 1 - branch_masks])
    bootstrap_counts = np.concatenate([draw.copies for draw in draws])
    weights = bootstrap_counts * (1 + _POSITIVE_LABEL_INCREMENT * data.label).astype(
        np.float32
    )
    forest_idx = np.arange(len(draws)).repeat([len(draw.copies) for draw in draws])
    total_weight = weights.sum(axis=1).astype(float)
    n_searched = np.zeros(len(draws), int)
    parent = np.arange(len(total_weight))
    mask_idx = None
    levels = []
    for depth in count():
        size, n_positive = _unpack_counts(total_weight)
        edge_idx = np.full(len(total_weight), -1)
        levels.append((edge_idx, size, n_positive))
        within_limits = (size >= min_split[forest_idx]) & (
            depth < max_depth[forest_idx]
        )
        splittable = np.flatnonzero(
            within_limits & (n_positive > 0) & (n_positive < size)
        )
        if not len(splittable):
            break
        forest_idx = forest_idx[splittable]
        total_weight = total_weight[splittable]
        weights = weights.take(parent[splittable], axis=0)
        if depth:
            weights *= branch_masks.take(mask_idx[splittable], axis=0)

        starts, n_searched = n_searched, n_searched + np.bincount(
            forest_idx, minlength=len(draws)
        )
        feature_subsets = np.concatenate(
            [draw.tried(*bounds) for draw, *bounds in zip(draws, starts, n_searched)]
        )
        left_weights = _cumulative_bin_weights(weights, feature_subsets, goes_left)
        split_nodes, split_idx = _find_best_splits(
            left_weights, total_weight, np.ceil(min_leaf)[forest_idx]
        )
        best_edge = (
            feature_subsets[split_nodes, split_idx // N_BINS].astype(np.intp) * N_BINS
            + split_idx % N_BINS
        )
        edge_idx[splittable[split_nodes]] = best_edge

        parent = split_nodes.repeat(2)
        left_total = left_weights[split_nodes, split_idx]
        mask_idx = np.column_stack([best_edge, best_edge + data.edges.size]).ravel()
        forest_idx = forest_idx[parent]
        total_weight = np.column_stack(
            [left_total, total_weight[split_nodes] - left_total]
        ).ravel()

    edge_idx, size, n_positive = map(np.concatenate, zip(*levels))
    is_split = edge_idx >= 0
    edge_idx = edge_idx.clip(0)
    left_child = np.where(
        is_split,
        len(bootstrap_counts) + 2 * is_split.cumsum() - 2,
        np.arange(len(edge_idx)),
    )
    return TreeArrays(
        roots=np.arange(len(bootstrap_counts)),
        children=np.column_stack([left_child, left_child + is_split]),
        is_split=is_split,
        feature=edge_idx // N_BINS,
        threshold=data.edges.take(edge_idx),
        value=n_positive / size,
        size=size,
    )


def _unpack_counts(total_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.floor(total_weight)
    return size, (total_weight - size) / _POSITIVE_LABEL_INCREMENT


def _cumulative_bin_weights(
    weights: np.ndarray, feature_subsets: np.ndarray, goes_left: np.ndarray
) -> np.ndarray:
    """Compute each node's cumulative weight per bin for every feature in its subset."""
    order = feature_subsets.ravel().argsort(kind="stable")
    node = order // feature_subsets.shape[1]
    left_weights = np.empty((feature_subsets.size, N_BINS), np.float32)
    offsets = np.bincount(feature_subsets.ravel()).cumsum().tolist()
    for left_masks, (start, stop) in zip(goes_left, pairwise([0, *offsets])):
        if start < stop:
            weights.take(node[start:stop], axis=0).dot(
                left_masks, out=left_weights[start:stop]
            )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return left_weights.take(inverse_order, axis=0).reshape(len(feature_subsets), -1)


def _find_best_splits(
    left_weights: np.ndarray, total_weight: np.ndarray, min_leaf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nodes that have a split with positive gain, and the index of each best split.

    Candidates are shortlisted in float32, then compared in float64.
    """
    size, n_positive = _unpack_counts(total_weight)
    min_size_product = np.where(
        size >= 2 * min_leaf, min_leaf * (size - min_leaf), np.inf
    )
    node_stats = np.array(
        [size, n_positive * _POSITIVE_LABEL_INCREMENT, min_size_product], np.float32
    )[:, :, None]
    is_near_best = np.empty(left_weights.shape, bool)
    for start in range(0, len(left_weights), _NODES_PER_BATCH):
        batch = slice(start, start + _NODES_PER_BATCH)
        n_total, scaled_positives, batch_min_product = node_stats[:, batch]
        n_left = np.floor(left_weights[batch])
        size_product = n_total - n_left
        size_product *= n_left
        gain = left_weights[batch] - n_left
        gain *= n_total
        n_left *= scaled_positives
        gain -= n_left
        gain *= gain
        if min_leaf[batch].max() > 1:
            gain *= size_product >= batch_min_product
        size_product += 1e-9
        gain /= size_product
        best_gain = gain[np.arange(len(gain)), gain.argmax(axis=1), None]
        np.greater(gain, best_gain * 0.9999, out=is_near_best[batch])

    # Drop duplicate candidates: an empty bin gives the same split as the previous bin.
    is_near_best = is_near_best.ravel()
    flat_weights = left_weights.ravel()
    is_near_best[1:] &= ~(is_near_best[:-1] & (flat_weights[1:] == flat_weights[:-1]))
    candidate_idx = np.flatnonzero(is_near_best)
    node = candidate_idx // left_weights.shape[1]
    n_left, n_left_positive = _unpack_counts(
        left_weights.take(candidate_idx).astype(float)
    )
    gain = (n_left_positive - n_left * (n_positive / size)[node]) ** 2 / (
        n_left * (size[node] - n_left)
    )
    best_gain = np.zeros(len(left_weights))
    np.maximum.at(best_gain, node, gain)
    best_idx = np.flatnonzero(gain == best_gain[node])
    return np.divmod(
        candidate_idx[best_idx[np.diff(node[best_idx], prepend=-1) > 0]],
        left_weights.shape[1],
    )
