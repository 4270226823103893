"""Simulate the returns from trading on the logged models' signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.functions.numeric import predict_direction
from hearthcast.operators.returns import (
    final_growth,
    follow_coin,
    follow_signals,
    period_returns,
)
from hearthcast.plans.evaluation.scores import read_latest_forecasts
from hearthcast.plans.inputs import read_actuals
from hearthcast.settings import COIN_FLIP_SEED


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded real return per model and region, alongside buy-and-hold."""
    forecasts = read_latest_forecasts(spark, data_dir).withColumn(
        "prediction", predict_direction()
    )
    return follow_signals(period_returns(read_actuals(spark, data_dir)), forecasts)


def coin_flip_returns(
    spark: SparkSession, data_dir: str, seed: int = COIN_FLIP_SEED
) -> DataFrame:
    """Compute each region's compounded real return for a random 50/50 baseline signal."""
    return follow_coin(period_returns(read_actuals(spark, data_dir)), seed)


def tradable_returns(
    spark: SparkSession, data_dir: str, signal_lag: int = 1
) -> DataFrame:
    """Compute the final return per model and region, lagging signals by ``signal_lag`` periods."""
    return final_growth(signal_returns(spark, data_dir), signal_lag)
