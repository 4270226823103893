"""Find correlated and redundant predictors over the backtest period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators.correlation import (
    correlated_groups,
    correlations_by_region,
    pooled_correlations,
)
from hearthcast.plans.inputs import filter_backtest_rows, build_standard_features
from hearthcast.settings import PREDICTORS
from hearthcast.sources.storage import stage_to_disk
from hearthcast.sources.tables import read_sources


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise predictor correlations, pooled across all regions."""
    complete_rows = (
        _read_backtest_features(spark, data_dir).select(*PREDICTORS).dropna()
    )
    return pooled_correlations(
        stage_to_disk(complete_rows, "complete_rows"), PREDICTORS
    )


def regional_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise predictor correlations for each region."""
    return correlations_by_region(_read_backtest_features(spark, data_dir), PREDICTORS)


def redundant_predictors(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Find each region's groups of highly correlated predictors, where one could replace the rest."""
    return correlated_groups(
        _read_backtest_features(spark, data_dir), PREDICTORS, threshold
    )


def _read_backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = read_sources(spark, data_dir)
    return filter_backtest_rows(build_standard_features(sources), sources)
