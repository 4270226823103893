import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from hearthcast.operators.folds import (
    summarize_folds,
    slice_rows,
    summarize_tuning_splits,
)
from hearthcast.operators.imputation import impute_with_fallbacks
from hearthcast.operators.medians import compute_table_medians
from hearthcast.settings import BacktestSchedule
from hearthcast.sources.schemas import create_small_df
from tests.support import collect_columns_by_week, collect_columns, week, make_weekly_df


def make_labelled_df(spark, x):
    return make_weekly_df(spark, x=x).withColumn("went_up", lit(1))


@pytest.mark.parametrize(
    ("n_weeks", "schedule", "n_train", "n_test"),
    [
        (380, BacktestSchedule(), [260, 312, 364], [52, 52, 16]),
        (317, BacktestSchedule(), [260, 312], [52, 5]),
        (317, BacktestSchedule(gap=13), [247, 299], [52, 5]),
        (
            200,
            BacktestSchedule(start=100, step=20),
            [100, 120, 140, 160, 180],
            [20] * 5,
        ),
        (260, BacktestSchedule(), [], []),
    ],
)
def test_folds_use_expanding_window_and_allow_partial_last_fold(
    spark, n_weeks, schedule, n_train, n_test
):
    summary = collect_columns(
        summarize_folds(make_labelled_df(spark, [1] * n_weeks), ["x"], schedule), "fold"
    )
    assert (summary["n_train"], summary["n_test"]) == (n_train, n_test)
    assert summary["train_last_date"] == [week(n - 1) for n in n_train]


def test_tuning_splits_apply_window_before_dropping_incomplete_rows(spark):
    df = make_labelled_df(spark, [None, None] + [1] * 20)
    summary = collect_columns(
        summarize_tuning_splits(df, ["x"], BacktestSchedule(start=12)), "fold"
    )
    assert summary["n_train"] == [4, 6, 8]
    assert summary["test_first_date"] == [week(6), week(8), week(10)]
    assert summary["test_last_date"] == [week(7), week(9), week(11)]


def test_tuning_splits_are_empty_with_too_few_dates(spark):
    assert (
        summarize_tuning_splits(make_labelled_df(spark, [1, 1, 1]), ["x"]).count() == 0
    )


def test_schedule_requires_positive_step():
    with pytest.raises(ValueError, match="positive"):
        BacktestSchedule(step=0)


def test_slice_rows_matches_list_slicing(spark):
    values = list(range(10))
    df = make_weekly_df(spark, x=values).orderBy(desc("x"))
    assert collect_columns_by_week(slice_rows(df, 2, 9, 3))["x"] == values[2:9:3]
    assert collect_columns_by_week(slice_rows(df, 7))["x"] == values[7:]


def make_single_column_dfs(spark, samples):
    return [create_small_df(spark, zip(sample), "x double") for sample in samples]


def test_medians_are_exact_on_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    samples = [
        [1, 2, 3, 4],
        [-0.0, 0.0, None, 5],
        [-1.7e308, 1.7e308, 1e-320],
        [7] * 1000 + [1, 9],
        list(1e9 + rng.random(1001) * 1e-3),
        list(rng.standard_cauchy(1000) * 1e-9),
    ]
    actual = compute_table_medians(
        make_single_column_dfs(spark, [*samples, [None], []]), ["x"], n_buckets=30
    )
    expected = [
        {"x": np.median([x for x in sample if x is not None])} for sample in samples
    ]
    assert actual == [*expected, {}, {}]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.floats(-1e12, 1e12), min_size=1), min_size=8, max_size=8))
def test_medians_match_numpy(spark, samples):
    actual = [
        medians["x"]
        for medians in compute_table_medians(
            make_single_column_dfs(spark, samples), ["x"]
        )
    ]
    assert actual == pytest.approx(list(map(np.median, samples)), rel=1e-15, abs=1e-300)


def test_imputation_prefers_forward_fill_then_backfill_then_median(spark):
    df = make_weekly_df(spark, 1, x=[None, 2, None, 6]).union(
        make_weekly_df(spark, 2, x=[None])
    )
    assert collect_columns_by_week(impute_with_fallbacks(df, ["x"]))["x"] == [
        2,
        2,
        2,
        6,
        4,
    ]


def test_imputation_drops_rows_that_cannot_be_filled(spark):
    assert (
        impute_with_fallbacks(
            make_weekly_df(spark, x=[1], y=[None]), ["x", "y"]
        ).count()
        == 0
    )


def test_imputation_forward_fills_only_predictors_partially_null_within_a_region(
    spark, capsys
):
    region1_df = make_weekly_df(spark, 1, whole=[1, 2], patchy=[None, 3], absent=[4, 6])
    region2_df = make_weekly_df(spark, 2, whole=[7], patchy=[8], absent=[None])
    imputed_df = impute_with_fallbacks(
        region1_df.union(region2_df), ["whole", "patchy", "absent"]
    )
    imputed_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("last(") == plan.count("last(patchy") == 1
    actual = collect_columns_by_week(imputed_df)
    assert (actual["whole"], actual["patchy"], actual["absent"]) == (
        [1, 2, 7],
        [3, 3, 8],
        [4, 6, 5],
    )
