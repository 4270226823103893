"""The low-quality texts in these tests are generated by corrupting synthetic prose."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from pytest import approx

from hearthcast.llm.factorisation import (
    FactorisationMachine,
    loss_gradient,
    predict_margins,
)
from hearthcast.llm.quality import FeatureSpace, QualityClassifier, QualityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    labels,
    generate_prose,
)
from tests.support import collect_sorted_tuples

FEATURE_SPACE = FeatureSpace(word_buckets=256, metadata_buckets=64)
CLASSIFIER = QualityClassifier(
    FEATURE_SPACE, FactorisationMachine(part_rows=60), max_fit_rows=120
)
SPARSE_ENTRIES = [
    [(0, 1.0), (2, 0.5), (5, -2.0)],
    [(1, 3.0)],
    [(2, 1.0), (3, 1.0), (4, 0.25), (5, 1.0)],
]
SPARSE_ROWS = pa.array(
    SPARSE_ENTRIES, pa.list_(pa.struct({"index": pa.int32(), "value": pa.float32()}))
)


def make_doc_text(doc_id):
    words = generate_prose(doc_id).split()
    corrupted_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:2] * 40),
    ]
    return (
        corrupted_texts[doc_id % 9]
        if doc_id % 9 < len(corrupted_texts)
        else generate_prose(doc_id, 20 + doc_id)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(i, make_doc_text(i), "web") for i in range(300)] + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def known(spark):
    return labels(
        spark, {i: int(i % 9 > 2) for i in range(150)} | {900: None, 908: 1, 9999: 0}
    )


@pytest.fixture(scope="module")
def model(docs, known):
    return CLASSIFIER.fit(docs, known)


def test_linear_time_margin_matches_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(4, 6))
    weights, factors = parameters[0], parameters[1:].T
    expected = [
        sum(weights[i] * x for i, x in row)
        + sum(
            factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(row, 2)
        )
        for row in SPARSE_ENTRIES
    ]
    assert predict_margins(parameters, SPARSE_ROWS) == approx(expected)


def test_gradient_matches_finite_difference():
    parameters, direction = np.random.default_rng(1).normal(size=(2, 4, 6))
    y_true = np.array([1, 0, 1])

    def compute_loss(step):
        margin = predict_margins(parameters + step * direction, SPARSE_ROWS)
        return (np.logaddexp(0, margin) - y_true * margin).mean()

    finite_difference = (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6
    assert (loss_gradient(parameters, SPARSE_ROWS, y_true) * direction).sum() == approx(
        finite_difference, rel=1e-5
    )


def test_filters_out_low_quality_unlabelled_documents(docs, model):
    unlabelled_df = docs.filter("doc_id BETWEEN 150 AND 299")
    assert model.n_examples == 120
    assert collect_sorted_tuples(
        model.keep_good(unlabelled_df)
    ) == collect_sorted_tuples(unlabelled_df.filter("doc_id % 9 > 2"))


def test_fit_and_scores_are_independent_of_partitioning(docs, known, model):
    refitted_model = CLASSIFIER.fit(docs.repartition(5), known.repartition(3))
    assert collect_sorted_tuples(
        refitted_model.scores(docs.repartition(4))
    ) == collect_sorted_tuples(model.scores(docs))


def test_scores_every_edge_case_row(spark, model):
    scores = model.scores(documents(spark, EDGE_CASE_ROWS))
    assert [0 <= row.score <= 1 for row in scores.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    actual = collect_by_doc_id(scores)
    assert (actual[900].score, actual[906].score) == (
        actual[901].score,
        actual[907].score,
    )
    assert model.scores(documents(spark, [])).count() == 0


def test_learns_nonlinear_metadata_interaction(spark):
    columns = ("id AS doc_id", "'x' AS text", "id % 2 AS a", "id % 4 > 1 AS b")
    docs = spark.range(200).selectExpr(*columns)
    labels_df = docs.select("doc_id", expr("int(a = int(b)) AS label"))
    model = QualityClassifier(FeatureSpace(("a", "b"), 8, 64)).fit(docs, labels_df)
    assert {row.doc_id % 4 for row in model.keep_good(docs).collect()} == {0, 3}


def test_keeps_all_documents_without_labels(spark, docs):
    model = CLASSIFIER.fit(docs, labels(spark, {}))
    assert {row.score for row in model.scores(docs).collect()} == {0.5}
    assert model.keep_good(docs).count() == docs.count()


def test_save_and_load_preserves_scores(spark, docs, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    assert (loaded_model.space, loaded_model.n_examples) == (
        model.space,
        model.n_examples,
    )
    assert collect_sorted_tuples(loaded_model.scores(docs)) == collect_sorted_tuples(
        model.scores(docs)
    )
