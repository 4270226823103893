"""Summarize backtest folds and tuning splits, and impute their missing values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
)

from hearthcast.functions.columns import string_array
from hearthcast.operators.folds import summarize_folds, summarize_tuning_splits
from hearthcast.operators.imputation import impute_with_fallbacks
from hearthcast.plans.inputs import read_history, read_model_rows
from hearthcast.settings import PREDICTORS, ROW_KEY, BacktestSchedule


def walk_forward_folds(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Return the date boundaries and sizes of each fold's training and test sets."""
    return summarize_folds(
        read_model_rows(spark, data_dir), PREDICTORS, schedule
    ).select(
        "fold",
        col("history_last_date").alias("train_last_date"),
        "test_first_date",
        "test_last_date",
        "n_test_dates",
        "n_test",
        "n_history",
        "n_train",
    )


def tuning_splits(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Return the time-ordered validation splits for tuning, all within the first training window."""
    return summarize_tuning_splits(
        read_model_rows(spark, data_dir), PREDICTORS, schedule
    ).select(
        col("fold").alias("split_no"),
        "train_last_date",
        col("test_first_date").alias("valid_first_date"),
        col("test_last_date").alias("valid_last_date"),
        "n_train",
        col("n_test_complete").alias("n_valid"),
    )


def class_weights(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Return each fold's class distribution and the positive-class weight that balances it."""
    n_down = col("n_train") - col("n_up")
    return summarize_folds(
        read_model_rows(spark, data_dir), PREDICTORS, schedule
    ).select(
        "fold",
        "n_up",
        n_down.alias("n_down"),
        try_divide("n_up", "n_train").alias("up_share"),
        try_divide(n_down, "n_up").alias("up_weight"),
    )


def impute_train_median(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Return the backtest rows with null predictors imputed from their fold's exact training medians."""
    dataset = read_history(spark, data_dir, schedule)
    imputed_df = dataset.filled_test_rows(dataset.folds())
    return imputed_df.select(*ROW_KEY, "fold", "n_missing", *PREDICTORS)


def approx_train_medians(
    spark: SparkSession,
    data_dir: str,
    schedule: BacktestSchedule = BacktestSchedule(),
    rank_error: float = 0.005,
) -> DataFrame:
    """Approximate all folds' training medians in one pass, within a relative rank error of ``rank_error``."""
    dataset = read_history(spark, data_dir, schedule)
    folds = dataset.folds()
    accuracy = math.ceil(2 / rank_error)
    approx_medians = array(
        *(percentile_approx(name, 0.5, accuracy) for name in PREDICTORS)
    )
    medians_by_feature = map_from_arrays(string_array(PREDICTORS), "medians")
    return (
        dataset.by_first_fold(folds)
        .withColumn("fold", explode(sequence("group_no", lit(len(folds) - 1))))
        .groupBy("fold")
        .agg(count("*").alias("n_train"), approx_medians.alias("medians"))
        .select(
            "fold",
            explode(medians_by_feature).alias("feature", "approx_median"),
            "n_train",
        )
        .select("fold", "feature", "n_train", "approx_median")
    )


def fill_cascade(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Return the fully imputed predictors of the backtest period, used for model explanations."""
    dataset = read_history(spark, data_dir, schedule)
    test_df = dataset.test_rows(dataset.folds()).select(*ROW_KEY, *PREDICTORS)
    return impute_with_fallbacks(test_df, PREDICTORS)
