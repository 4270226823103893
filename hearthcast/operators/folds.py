"""Split a panel by time into walk-forward folds for backtests and validation splits for tuning.

Positions index the distinct dates across all regions, so every region has the same split
boundaries. Rows are first aggregated to one per date, and only that calendar is sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from hearthcast.functions.columns import all_not_null
from hearthcast.functions.series import (
    global_date_window,
    series_window,
    full_partition_window,
)
from hearthcast.settings import LABEL, PREDICTORS, BacktestSchedule


def is_trainable(predictors: Sequence[str] = PREDICTORS) -> Column:
    """Return a condition that is true when the label and all predictors are non-null."""
    return all_not_null([LABEL, *predictors])


def slice_rows(
    df: DataFrame,
    start: int = 0,
    stop: int | None = None,
    step: int = 1,
    keys: Sequence[str] = ("region_id",),
) -> DataFrame:
    """Select the rows of each series at ``range(start, stop, step)``, zero-indexed in time order."""
    if start < 0 or step < 1:
        raise ValueError("start must not be negative and step must be positive")
    row_no = col("row_no")
    in_slice = (row_no >= start) & ((row_no - start) % step == 0)
    return (
        df.withColumn("row_no", row_number().over(series_window(*keys)) - 1)
        .filter(in_slice if stop is None else in_slice & (row_no < stop))
        .drop("row_no")
    )


def assign_date_folds(
    dates_df: DataFrame, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Add ``pos`` and ``fold`` to one row per date. ``fold`` is null before ``schedule.start``."""
    pos = col("pos")
    fold = when(pos >= schedule.start, floor((pos - schedule.start) / schedule.step))
    indexed_df = dates_df.withColumn("pos", row_number().over(global_date_window()) - 1)
    return indexed_df.withColumn("fold", fold.cast("int"))


def summarize_folds(
    df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    schedule: BacktestSchedule = BacktestSchedule(),
) -> DataFrame:
    """Return one summary row per walk-forward fold, including a partial final fold.

    ``history_last_date`` and ``n_history`` describe all rows in the fold's training window.
    ``train_last_date``, ``n_train`` and ``n_up`` describe the trainable subset. The ``test``
    columns describe the test period.
    """
    return _aggregate_fold_stats(
        assign_date_folds(_count_by_date(df, predictors), schedule), schedule.gap
    )


def summarize_tuning_splits(
    df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    schedule: BacktestSchedule = BacktestSchedule(),
) -> DataFrame:
    """Return one summary row per tuning split, with the same schema as :func:`summarize_folds`.

    Only dates in the first fold's history that have trainable rows are used. The latest of them
    are divided into equal validation periods, and each split trains on the dates before its period.
    """
    date_window = global_date_window()
    n_splits = schedule.n_splits
    n_dates = count("*").over(full_partition_window(date_window))
    n_later_dates = n_dates - row_number().over(date_window)
    n_later_splits = floor(try_divide(n_later_dates, floor(n_dates / (n_splits + 1))))
    tuning_dates_df = (
        assign_date_folds(_count_by_date(df, predictors), schedule)
        .filter((col("pos") < schedule.start - schedule.gap) & (col("n_trainable") > 0))
        .withColumn("fold", (n_splits - 1 - n_later_splits).cast("int"))
    )
    return _aggregate_fold_stats(tuning_dates_df, schedule.gap)


def _count_by_date(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    trainable = is_trainable(predictors)
    return df.groupBy("obs_date").agg(
        count("*").alias("n_rows"),
        count_if(trainable).alias("n_trainable"),
        count_if(trainable & (col(LABEL) == 1)).alias("n_rises"),
    )


def _aggregate_fold_stats(dates_df: DataFrame, gap: int) -> DataFrame:
    """Aggregate each fold's test period and its history, skipping ``gap`` dates between the two."""
    history_window = global_date_window().rowsBetween(
        Window.unboundedPreceding, -1 - gap
    )
    trainable_date = when(col("n_trainable") > 0, col("obs_date"))
    history_stats = {
        "history_last_date": F.max("obs_date").over(history_window),
        "train_last_date": F.max(trainable_date).over(history_window),
        "n_history": coalesce(F.sum("n_rows").over(history_window), lit(0)),
        "n_train": coalesce(F.sum("n_trainable").over(history_window), lit(0)),
        "n_up": coalesce(F.sum("n_rises").over(history_window), lit(0)),
    }
    return (
        dates_df.withColumns(history_stats)
        .filter(col("fold") >= 0)
        .groupBy("fold")
        .agg(
            *(min_by(name, "obs_date").alias(name) for name in history_stats),
            F.min("obs_date").alias("test_first_date"),
            F.max("obs_date").alias("test_last_date"),
            count("*").cast("int").alias("n_test_dates"),
            F.sum("n_rows").alias("n_test"),
            F.sum("n_trainable").alias("n_test_complete"),
        )
    )
