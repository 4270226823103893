"""Impute missing predictors, since the tree models do not accept nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.functions.columns import all_not_null, count_nulls, quoted
from hearthcast.functions.series import forward_backward_fill, series_window
from hearthcast.operators.medians import compute_column_medians


def impute_with_values(
    df: DataFrame, predictors: Sequence[str], fill_values: Mapping[str, float | Column]
) -> DataFrame:
    """Replace null predictors with ``fill_values``. ``n_missing`` counts nulls before imputation."""
    dtypes = dict(df.dtypes)
    filled_cols = {
        name: coalesce(name, lit(fill_values[name]).cast(dtypes[name]))
        for name in fill_values
    }
    return df.withColumns({"n_missing": count_nulls(predictors)} | filled_cols)


def impute_with_fallbacks(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Forward-fill and backfill within each region, then fall back to the global median.

    Rows that still have a null predictor are dropped. ``df`` is scanned more than once.
    """
    partly_null_cols, all_null_cols = _classify_missing_predictors(df, predictors)
    medians = compute_column_medians(df, all_null_cols)
    window = series_window("region_id")
    # Fix the partition count because the downstream model explanations are expensive per row.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), "region_id"
    )
    filled_df = partitioned_df.withColumns(
        {name: forward_backward_fill(name, window) for name in partly_null_cols}
    )
    return (
        impute_with_values(filled_df, predictors, medians)
        .drop("n_missing")
        .filter(all_not_null(predictors))
    )


def _classify_missing_predictors(
    df: DataFrame, predictors: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the predictors that are partly null in any region, and those all null in any region."""
    counts_sql = ", ".join(f"count({quoted(name)})" for name in predictors)
    null_flags_df = (
        df.groupBy("region_id")
        .agg(expr("count(*) AS n"), expr(f"array({counts_sql}) AS own"))
        .selectExpr("n", "posexplode(own) AS (place, n_values)")
        .groupBy("place")
        .agg(expr("any(n_values BETWEEN 1 AND n - 1)"), expr("any(n_values = 0)"))
    )
    null_flags = sorted(null_flags_df.collect())
    partly_null_cols = [
        predictors[idx] for idx, is_partly_null, _ in null_flags if is_partly_null
    ]
    return partly_null_cols, [
        predictors[idx] for idx, _, is_all_null in null_flags if is_all_null
    ]
