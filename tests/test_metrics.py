import numpy as np
import pytest
from pytest import approx

from hearthcast.operators.metrics import (
    compute_binary_metrics,
    unpivot_confusion_counts,
    rank_features,
    format_scores,
)
from hearthcast.sources.schemas import create_small_df
from tests.support import collect_sorted_tuples


def metrics_from_counts(spark, tn, fp, fn, tp, unlabelled=0):
    rows = [(0, 0, tn), (0, 1, fp), (1, 0, fn), (1, 1, tp), (None, 1, unlabelled)]
    counts_df = create_small_df(
        spark, rows, "went_up int, prediction int, n bigint"
    ).filter("n > 0")
    return compute_binary_metrics(counts_df, by=[], weight="n")


@pytest.mark.parametrize(
    ("counts", "scores"),
    [
        ((323, 71, 74, 180), ("77.62%", "0.713", "0.530", "0.717", "0.709")),
        ((326, 68, 101, 153), ("73.92%", "0.644", "0.443", "0.692", "0.602")),
        ((322, 72, 94, 160), ("74.38%", "0.658", "0.455", "0.690", "0.630")),
        ((3, 0, 1, 0), ("75.00%", "0.000", "0.000", "0.000", "0.000")),
        ((0, 2, 2, 0), ("0.00%", "0.000", "-1.000", "0.000", "0.000")),
    ],
)
def test_computes_scores_from_confusion_counts(spark, counts, scores):
    assert (
        tuple(format_scores(metrics_from_counts(spark, *counts), by=[]).first())
        == scores
    )


def test_large_counts_do_not_overflow(spark):
    assert metrics_from_counts(
        spark, 3 * 10**12, 10**12, 10**12, 3 * 10**12
    ).first().mcc == approx(0.5)


def test_confusion_matrix_has_four_cells_for_single_class_and_ignores_unlabelled_rows(
    spark,
):
    confusion_df = unpivot_confusion_counts(
        metrics_from_counts(spark, 5, 0, 0, 0, unlabelled=9), by=[]
    )
    assert collect_sorted_tuples(confusion_df) == [
        (0, 0, 5),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_rank_features_breaks_ties_by_name_and_keeps_top_n(spark):
    scores_df = create_small_df(
        spark, [("c", 1), ("b", 1), ("a", -1), ("d", 2)], "feature string, x int"
    )
    assert collect_sorted_tuples(rank_features(scores_df, "x", top=2)) == [
        ("b", 1, 2),
        ("d", 2, 1),
    ]
