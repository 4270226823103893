"""Compare forecast accuracy between pairs of models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lag,
    lit,
    sort_array,
    sqrt,
    struct,
)

from hearthcast.functions.series import series_window, full_partition_window
from hearthcast.settings import HORIZON_WEEKS, ROW_KEY

_MODEL_PAIR_KEY = ("model_a", "model_b")


def compute_pairwise_accuracy_diffs(
    outcomes: DataFrame, overlap: int = HORIZON_WEEKS
) -> DataFrame:
    """Average each model pair's accuracy difference (a minus b) on shared forecasts over dates.

    Forecasts made fewer than ``overlap`` dates apart have overlapping horizons, so their
    differences are autocorrelated. ``std_error`` corrects for this with Newey-West weights.
    """
    pair_window = series_window(*_MODEL_PAIR_KEY)
    accuracy_diff = (col("n_only_a") - col("n_only_b")) / col("n_shared")
    deviation = col("excess")
    lag_terms = (
        2 * (1 - k / overlap) * lag(deviation, k, 0).over(pair_window)
        for k in range(1, overlap)
    )
    return (
        _count_shared_forecasts_by_date(outcomes)
        .withColumn(
            "excess",
            accuracy_diff - avg(accuracy_diff).over(full_partition_window(pair_window)),
        )
        .withColumn("variance", deviation * sum(lag_terms, deviation))
        .groupBy(*_MODEL_PAIR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_shared", "n_only_a", "n_only_b")),
            count("*").cast("int").alias("n_dates"),
            avg(accuracy_diff).alias("mean_gap"),
            (sqrt(greatest(F.sum("variance"), lit(0.0))) / count("*")).alias(
                "std_error"
            ),
        )
    )


def _count_shared_forecasts_by_date(outcomes: DataFrame) -> DataFrame:
    """Count shared forecasts, and those only one model got right, per model pair and date.

    Regions are pre-aggregated by which models were correct, so only counts are exploded into pairs.
    """
    model_results = sort_array(collect_list(struct("model_name", "is_correct"))).alias(
        "verdicts"
    )
    return (
        outcomes.groupBy(*ROW_KEY)
        .agg(model_results)
        .groupBy("obs_date", "verdicts")
        .count()
        .select("*", inline("verdicts").alias("model_a", "a_is_right"))
        .select("*", inline("verdicts").alias("model_b", "b_is_right"))
        .filter("model_a < model_b")
        .groupBy(*_MODEL_PAIR_KEY, "obs_date")
        .agg(
            expr("sum(count) AS n_shared"),
            expr("sum(count * int(a_is_right > b_is_right)) AS n_only_a"),
            expr("sum(count * int(a_is_right < b_is_right)) AS n_only_b"),
        )
    )
