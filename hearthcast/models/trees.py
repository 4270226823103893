"""Node-table representation and scoring of fitted tree ensembles.

Unlike MLlib's own models, a node table supports truncation, pruning and feature attribution from
Python.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, posexplode

from hearthcast.arrays import matrix_to_list_array, list_array_to_matrix
from hearthcast.functions.columns import double_array
from hearthcast.models.base import Model
from hearthcast.sources import storage

# ``node`` is the index within each tree, with the root at 0. Leaves have feature -1. A row goes
# left if its value is at most the threshold. ``size`` is the number of training rows that reached
# the node, and ``gain`` is the per-row impurity decrease from its split.
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, "
    "value double, size double, gain double"
)

# Maximum number of nodes per broadcast (about 500 MB).
MAX_NODES = 10_000_000
_TRAVERSALS_PER_BATCH = 65_536

# Bitmask scoring visits every node but processes 64 rows per word, so it is faster than per-row
# traversal for many rows and moderately sized trees. Both methods reach the same leaves.
_BITMASK_MIN_ROWS = 1000
_BITMASK_MAX_NODES = 1000
_WORDS_PER_BATCH = 1 << 17

# Shallow trees are scored as perfect binary trees, using a buffer that fits in the CPU cache.
_MAX_PERFECT_TREE_DEPTH = 7
_WORDS_IN_CACHE = 1 << 15


def check_node_count(n_nodes: int) -> None:
    """Raise ``ValueError`` if there are too many nodes to broadcast to the executors."""
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"{n_nodes} nodes exceed {MAX_NODES}: lower max_fit_rows or max_depth"
        )


@dataclass(frozen=True)
class TreeArrays:
    """A node table as arrays. ``roots`` and ``children`` hold indices; a leaf is its own child."""

    roots: np.ndarray
    children: np.ndarray
    is_split: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, min_split: int = 0) -> TreeArrays:
        """Convert a table sorted by tree and node. Nodes below ``min_split`` rows become leaves."""
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        node_idx = np.arange(len(nodes))
        root_idx = node_idx - columns["node"]
        is_split = (columns["feature"] >= 0) & (columns["size"] >= min_split)
        children = [
            np.where(is_split, root_idx + columns[side], node_idx)
            for side in ("left", "right")
        ]
        return cls(
            roots=np.flatnonzero(columns["node"] == 0),
            children=np.column_stack(children),
            is_split=is_split,
            feature=columns["feature"].clip(0).astype(np.intp),
            threshold=columns["threshold"],
            value=columns["value"],
            size=columns["size"],
        )

    def depth(self) -> int:
        """Return the number of splits on the longest root-to-leaf path."""
        nodes = self.roots
        depth = 0
        while len(nodes := self.children[nodes[self.is_split[nodes]]].ravel()):
            depth += 1
        return depth

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each tree and row of ``x``, with shape (n_trees, n_rows)."""
        return np.fromiter(self.tree_by_tree(x), (float, (len(x),)), len(self.roots))

    def tree_by_tree(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield :meth:`leaf_values` one tree at a time, without materializing the full matrix."""
        if len(x) >= _BITMASK_MIN_ROWS and len(self.value) <= _BITMASK_MAX_NODES * len(
            self.roots
        ):
            return self._sifted_values(x)
        return (
            values for leaves in self._walks(x) for values in self.value.take(leaves)
        )

    def pruned_values(
        self, x: np.ndarray, min_splits: Iterable[int]
    ) -> dict[int, np.ndarray]:
        """Return :meth:`leaf_values` after pruning at each ``min_split``, using one traversal."""
        node_idx = np.arange(len(self.size))
        parent = node_idx.copy()
        parent[self.children[self.is_split]] = node_idx[self.is_split, None]
        leaves = np.concatenate([*self._walks(x)])
        values = {}
        for min_split in min_splits:
            pruned_leaf = np.where(self.size.take(parent) < min_split, parent, node_idx)
            while ((ancestor := pruned_leaf.take(pruned_leaf)) != pruned_leaf).any():
                pruned_leaf = ancestor
            values[min_split] = self.value.take(pruned_leaf).take(leaves)
        return values

    def _walks(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf indices that the rows reach, one batch of trees at a time."""
        n_rows, n_features = x.shape
        batch_size = max(1, _TRAVERSALS_PER_BATCH // n_rows)
        for start in range(0, len(self.roots), batch_size):
            roots = self.roots[start : start + batch_size]
            row_offsets = np.tile(np.arange(n_rows) * n_features, len(roots))
            yield self._descend(roots.repeat(n_rows), row_offsets, x.ravel()).reshape(
                -1, n_rows
            )

    def swap_effects(self, x: np.ndarray, x_donor: np.ndarray) -> np.ndarray:
        """Return the change in each row's leaf sum when each predictor takes the donor's value.

        A swap has no effect until the first split where the donor's value takes the other branch.
        Each row therefore traverses a tree once, and a predictor's alternate path is only
        traversed from such a split.
        """
        n_rows, n_features = x.shape
        effects = np.zeros(x.size)
        # One copy of each row per predictor, with that predictor set to the donor's value.
        x_swapped = np.where(
            np.eye(n_features, dtype=bool), x_donor[:, None], x[:, None]
        ).ravel()
        for root in self.roots:
            row = np.arange(n_rows)
            node = np.full(n_rows, root)
            leaf = node.copy()
            alt_start = np.full(x.size, -1)
            while len(active := np.flatnonzero(self.is_split.take(node))):
                row, node = row.take(active), node.take(active)
                flat_idx = row * n_features + self.feature.take(node)
                donor_child = self._step(node, x_donor.take(flat_idx))
                leaf[row] = node = self._step(node, x.take(flat_idx))
                newly_diverged = np.flatnonzero(
                    (donor_child != node) & (alt_start.take(flat_idx) < 0)
                )
                alt_start[flat_idx.take(newly_diverged)] = donor_child.take(
                    newly_diverged
                )
            diverged = np.flatnonzero(alt_start >= 0)
            alt_leaves = self._descend(
                alt_start.take(diverged), diverged * n_features, x_swapped
            )
            effects[diverged] += self.value.take(alt_leaves) - self.value.take(
                leaf.take(diverged // n_features)
            )
        return effects.reshape(x.shape)

    def _sifted_values(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield :meth:`leaf_values` using row bitmasks, evaluating each distinct condition once."""
        n_rows, n_words = len(x), -(-len(x) // 64)
        columns = np.zeros((x.shape[1], 64 * n_words), x.dtype)
        columns[:, :n_rows] = x.T
        condition_idx = np.zeros(len(self.value), np.intp)
        bitmasks = []
        for feature, column in enumerate(columns):
            nodes = np.flatnonzero(self.is_split & (self.feature == feature))
            thresholds = np.unique(self.threshold[nodes])
            condition_idx[nodes] = sum(map(len, bitmasks)) + thresholds.searchsorted(
                self.threshold[nodes]
            )
            bitmasks.append(np.packbits(column > thresholds[:, None], axis=1))
        goes_right = np.concatenate(bitmasks).view(np.uint64)

        if (depth := self.depth()) <= _MAX_PERFECT_TREE_DEPTH:
            yield from self._sift_as_full(depth, goes_right, condition_idx, n_rows)
            return
        batch_size = max(
            1, _WORDS_PER_BATCH * len(self.roots) // (n_words * len(self.value))
        )
        for start in range(0, len(self.roots), batch_size):
            roots = self.roots[start : start + batch_size]
            yield from self._sift(roots, goes_right, condition_idx, n_rows)

    def _sift_as_full(
        self, depth: int, goes_right: np.ndarray, condition_idx: np.ndarray, n_rows: int
    ) -> Iterator[np.ndarray]:
        """Score as perfect binary trees, where each level's branch is one bit of the leaf index."""
        node, level_conditions = self.roots[None], []
        for _ in range(depth):
            level_conditions.append(condition_idx[node])
            node = np.concatenate([self.children[node, 0], self.children[node, 1]])
        n_words = goes_right.shape[1]
        batch_size = max(1, _WORDS_IN_CACHE // (n_words * (len(node) + 16)))
        for start in range(0, len(self.roots), batch_size):
            batch = slice(start, start + batch_size)
            values = self.value[node[:, batch].T]
            row_masks = np.empty((len(node), len(values), n_words), np.uint64)
            row_masks[0] = ~np.uint64(0)
            branch_bits = []
            for conditions in level_conditions:
                left = row_masks[: len(conditions)]
                right = row_masks[len(conditions) : 2 * len(conditions)]
                goes_right.take(conditions[:, batch], axis=0, out=right, mode="wrap")
                right &= left
                left ^= right
                branch_bits.append(np.bitwise_or.reduce(right))
            leaf_indices = np.zeros((len(values), 64 * n_words), np.uint8)
            for bits in reversed(branch_bits):
                leaf_indices += leaf_indices
                leaf_indices += np.unpackbits(bits.view(np.uint8)).reshape(
                    leaf_indices.shape
                )
            for tree_values, leaf_idx in zip(values, leaf_indices):
                yield tree_values.take(leaf_idx[:n_rows], mode="wrap")

    def _sift(
        self,
        roots: np.ndarray,
        goes_right: np.ndarray,
        condition_idx: np.ndarray,
        n_rows: int,
    ) -> Iterator[np.ndarray]:
        """Propagate row bitmasks down the given trees, then decode each leaf index bit by bit."""
        node = roots
        row_masks = ~np.zeros((len(roots), goes_right.shape[1]), np.uint64)
        leaves_by_level = []
        while len(node):
            is_split = self.is_split[node]
            leaves_by_level.append((node[~is_split], row_masks[~is_split]))
            node = node[is_split]
            row_masks = row_masks[is_split]
            right = row_masks & goes_right[condition_idx[node]]
            node = self.children[node].T.ravel()
            row_masks = np.concatenate([row_masks ^ right, right])
        leaves, row_masks = map(np.concatenate, zip(*leaves_by_level))
        order = leaves.argsort()
        for tree_leaves in np.split(order, leaves[order].searchsorted(roots[1:])):
            leaf_idx = np.zeros(n_rows, np.min_scalar_type(len(tree_leaves) - 1))
            merged_masks = row_masks[tree_leaves]
            for bit in reversed(range((len(tree_leaves) - 1).bit_length())):
                merged_masks, upper_masks = (
                    merged_masks[: 1 << bit],
                    merged_masks[1 << bit :],
                )
                merged_masks[: len(upper_masks)] |= upper_masks
                leaf_idx += leaf_idx
                leaf_idx += np.unpackbits(
                    np.bitwise_or.reduce(upper_masks).view(np.uint8), count=n_rows
                )
            yield self.value[leaves[tree_leaves]].take(leaf_idx, mode="wrap")

    def _descend(
        self, node: np.ndarray, row_offsets: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Traverse from each start node to a leaf, dropping finished traversals every few steps."""
        leaves = node.copy()
        traversal_idx = np.arange(len(node))
        while len(active := np.flatnonzero(self.is_split.take(node))):
            if len(active) < len(traversal_idx):
                traversal_idx = traversal_idx.take(active)
                node = node.take(active)
                row_offsets = row_offsets.take(active)
            for _ in range(3):
                node = self._step(
                    node, cells.take(row_offsets + self.feature.take(node))
                )
            leaves[traversal_idx] = node
        return leaves

    def _step(self, node: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        return self.children.take(
            2 * node + (feature_values > self.threshold.take(node))
        )


class TreeEnsemble(Model):
    """A fitted random forest or gradient-boosted ensemble."""

    @property
    @abstractmethod
    def tree_model(self) -> TreeModel:
        """The node-table representation of this model."""


@dataclass(frozen=True)
class TreeModel(TreeEnsemble):
    """A random forest (mean of leaf probabilities) or boosted ensemble (sum of leaf log-odds).

    Uses the first ``n_trees`` trees of the broadcast node table at index ``member``, treating nodes
    with fewer than ``min_split`` rows as leaves. Models that differ only in ``n_trees`` and
    ``min_split`` share a node table.
    """

    predictors: tuple[str, ...]
    boosted: bool
    shared: Broadcast
    member: int
    n_trees: int
    min_split: int = 0

    @classmethod
    def share(
        cls,
        spark: SparkSession,
        tables: Sequence[pa.Table],
        predictors: Sequence[str],
        boosted: bool,
    ) -> list[TreeModel]:
        """Check the total size, broadcast the tables together and return one model per table."""
        check_node_count(sum(map(len, tables)))
        tables = [
            nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
            for nodes in tables
        ]
        broadcast_tables = spark.sparkContext.broadcast(tables)
        return [
            cls(
                tuple(predictors),
                boosted,
                broadcast_tables,
                table_idx,
                nodes["tree"][-1].as_py() + 1,
            )
            for table_idx, nodes in enumerate(tables)
        ]

    @property
    def tree_model(self) -> TreeModel:
        return self

    def save(self, spark: SparkSession, folder: str) -> None:
        storage.write_table(
            spark.createDataFrame(self.nodes(), NODE_SCHEMA), folder, "nodes"
        )
        metadata = {
            name: getattr(self, name) for name in ("predictors", "boosted", "min_split")
        }
        storage.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        metadata = storage.read_json(spark, f"{folder}/model.json")
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes").toArrow()
        (model,) = cls.share(
            spark, [nodes], metadata["predictors"], metadata["boosted"]
        )
        return model.cut(model.n_trees, metadata["min_split"])

    def cut(self, n_trees: int, min_split: int = 0) -> TreeModel:
        """Return a copy truncated to the first ``n_trees`` trees and pruned at ``min_split``."""
        return replace(self, n_trees=n_trees, min_split=min_split)

    def nodes(self) -> pa.Table:
        """Return the node table for the first ``n_trees`` trees."""
        nodes = self.shared.value[self.member]
        return nodes.slice(0, np.searchsorted(nodes["tree"].to_numpy(), self.n_trees))

    def trees(self) -> TreeArrays:
        """Return the truncated and pruned trees as arrays for traversal."""
        return TreeArrays.of(self.nodes(), self.min_split)

    @property
    def tree_weight(self) -> float:
        """The weight of each tree's leaf value in the model output."""
        return 1.0 if self.boosted else 1.0 / self.n_trees

    def probability(self, leaf_sum: np.ndarray) -> np.ndarray:
        """Convert the sum of a row's leaf values to the positive-class probability."""
        if self.boosted:
            return np.exp(-np.logaddexp(0, -leaf_sum))
        return leaf_sum / self.n_trees

    def transform(self, rows: DataFrame, output: str = "p_up") -> DataFrame:
        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(
                _predict_probabilities([self], list_array_to_matrix(features))[:, 0]
            )

        return rows.withColumn(output, score(double_array(self.predictors)))

    @classmethod
    def transform_many(
        cls, models: Sequence[TreeModel], rows: DataFrame, output: str
    ) -> DataFrame:
        @arrow_udf("array<double>")
        def score(features: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                _predict_probabilities(models, list_array_to_matrix(features))
            )

        return rows.withColumn(output, score(double_array(models[0].predictors)))

    def transform_swapped(
        self, rows: DataFrame, predictors: Sequence[str]
    ) -> DataFrame:
        if tuple(predictors) != self.predictors:
            return super().transform_swapped(rows, predictors)

        @arrow_udf("array<double>")
        def score(features: pa.Array, donor_features: pa.Array) -> pa.Array:
            trees = self.trees()
            x = list_array_to_matrix(features)
            effects = np.insert(
                trees.swap_effects(x, list_array_to_matrix(donor_features)),
                0,
                0.0,
                axis=1,
            )
            return matrix_to_list_array(
                self.probability(sum(trees.leaf_values(x))[:, None] + effects)
            )

        return rows.select(
            "*", posexplode(score("own", "donor")).alias("swapped", "p_up")
        )


def _predict_probabilities(models: Sequence[TreeModel], x: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (n_rows, n_models).

    Models that differ only in their number of trees share one traversal.
    """
    model_groups: dict[tuple, list[int]] = {}
    for i, model in enumerate(models):
        model_groups.setdefault(
            (id(model.shared), model.member, model.min_split), []
        ).append(i)
    probabilities = np.empty((len(x), len(models)))
    for group in model_groups.values():
        largest_model = max((models[i] for i in group), key=lambda model: model.n_trees)
        leaf_values = largest_model.trees().tree_by_tree(x)
        leaf_sum = np.zeros(len(x))
        n_added = 0
        for i in sorted(group, key=lambda i: models[i].n_trees):
            # Sum one tree at a time so a row's result does not depend on which batch it is in.
            for tree_values in islice(leaf_values, models[i].n_trees - n_added):
                leaf_sum += tree_values
            n_added = models[i].n_trees
            probabilities[:, i] = models[i].probability(leaf_sum)
    return probabilities
