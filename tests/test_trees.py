"""Test tree models against MLlib predictions, and explanations against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit, rand, xxhash64
from pytest import approx

from hearthcast.models import trees as tree_tables
from hearthcast.models.forest import RandomForest
from hearthcast.models.mllib import MLlibClassifier
from tests.support import (
    collect_columns_by_week,
    make_synthetic_history,
    make_synthetic_rows,
)

FOREST = RandomForest(n_trees=8, max_depth=4, max_features=2)


@pytest.fixture(scope="module")
def train(history):
    return history.everything()


@pytest.fixture(scope="module")
def forest(train):
    return FOREST.fit(train)


def p_up(model, df):
    return collect_columns_by_week(model.transform(df))["p_up"]


def make_synthetic_examples(n_rows=150, n_features=5):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n_rows, n_features))
    return x, (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(size=n_rows) > 0).astype(int)


def test_fit_is_independent_of_shuffle_partition_count(spark):
    def fit_and_predict(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        train = make_synthetic_history(
            session, make_synthetic_rows(n_regions=250)
        ).everything()
        assert train.n_rows > 20_000
        return p_up(replace(FOREST, max_fit_rows=None).fit(train), train.rows)

    assert fit_and_predict(1) == fit_and_predict(7)


def test_sample_selects_exact_row_count_by_seeded_key_hash(spark):
    train = make_synthetic_history(
        spark, make_synthetic_rows(n_regions=50)
    ).everything()
    sampled = collect_columns_by_week(train.sample(100, seed=1).rows)
    lowest_hash_df = train.rows.orderBy(
        xxhash64(lit(1), "region_id", "obs_date")
    ).limit(100)
    assert (
        sampled
        == collect_columns_by_week(lowest_hash_df)
        != collect_columns_by_week(train.sample(100, seed=2).rows)
    )


def test_node_id_caching_does_not_change_fitted_forest(train, monkeypatch):
    forest = RandomForest(n_trees=5)
    cached_debug_string = forest.fit(train).fitted.toDebugString
    monkeypatch.setattr(
        "hearthcast.models.forest._REMEMBER_NODES_FROM_DEPTH", forest.max_depth + 1
    )
    assert (
        forest.fit(train).fitted.toDebugString.splitlines()[1:]
        == cached_debug_string.splitlines()[1:]
    )


def test_fit_is_independent_of_row_order(train, forest):
    shuffled_train = replace(train, rows=train.rows.repartition(5, rand(1)))
    assert p_up(FOREST.fit(shuffled_train), train.rows) == p_up(forest, train.rows)


def test_rejects_ensemble_when_actual_node_count_exceeds_limit(
    train, forest, monkeypatch
):
    monkeypatch.setattr(tree_tables, "MAX_NODES", forest.fitted.totalNumNodes)
    assert replace(forest).tree_model.n_trees == 8
    monkeypatch.setattr(tree_tables, "MAX_NODES", forest.fitted.totalNumNodes - 1)
    with pytest.raises(ValueError, match="nodes"):
        replace(FOREST, min_split=10).fit(train)


def get_reachable_nodes(trees):
    nodes = list(trees.roots)
    for node in nodes:
        nodes.extend(trees.children[node] if trees.is_split[node] else [])
    return np.array(nodes)


def expected_output(trees, node, row, feature_subset):
    if not trees.is_split[node]:
        return trees.value[node]
    feature = trees.feature[node]
    children = trees.children[node]
    if feature in feature_subset:
        child = children[int(row[feature] > trees.threshold[node])]
        return expected_output(trees, child, row, feature_subset)
    outputs = [expected_output(trees, child, row, feature_subset) for child in children]
    return np.average(outputs, weights=trees.size[children])
