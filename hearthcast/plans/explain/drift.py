"""Detect feature drift between each fold's training and test data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from hearthcast.functions.columns import double_array, string_array
from hearthcast.functions.series import series_window
from hearthcast.models.history import fold_number
from hearthcast.operators.folds import is_trainable
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.plans.inputs import read_history
from hearthcast.settings import PREDICTORS, BacktestSchedule

_BEFORE_FIRST_FOLD = -1


def predictor_drift(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Count, per fold and predictor, the test values outside the range of the training rows.

    Trees cannot extrapolate, so a large ``outside_share`` often explains a poorly performing fold.
    """
    history = read_history(spark, data_dir, schedule)
    folds = history.folds()
    feature_values = history.rows.select(
        coalesce(fold_number(folds), lit(_BEFORE_FIRST_FOLD)).alias("fold"),
        is_trainable().alias("is_trainable"),
        double_array(PREDICTORS).alias("values"),
    ).select(
        "fold", "is_trainable", posexplode_outer("values").alias("position", "value")
    )

    value = col("value")
    train_value = when(col("is_trainable"), value)
    prior_folds = series_window("position", time="fold").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_ranges = (
        feature_values.groupBy("fold", "position")
        .agg(
            F.min(train_value).alias("train_min"), F.max(train_value).alias("train_max")
        )
        .withColumn("train_min", F.min("train_min").over(prior_folds))
        .withColumn("train_max", F.max("train_max").over(prior_folds))
        .dropna()
    )
    feature = get(string_array(PREDICTORS), "position").alias("feature")
    outside_share = try_divide(col("n_below") + col("n_above"), "n_test")
    return (
        feature_values.join(
            broadcast_if_small(train_ranges, len(folds) * len(PREDICTORS)),
            ["fold", "position"],
        )
        .groupBy("fold", feature, "train_min", "train_max")
        .agg(
            count(value).alias("n_test"),
            count_if(value < col("train_min")).alias("n_below"),
            count_if(value > col("train_max")).alias("n_above"),
        )
        .withColumn("outside_share", outside_share)
    )
