"""Compute exact medians over any number of rows in bounded memory.

Spark's ``median`` collects every distinct value of a group in one task. This module instead uses a
histogram to find the bucket containing the median, then searches only that bucket in the next pass.
The first histogram is logarithmic and later ones are linear. Once a bucket is small enough, its
values are counted individually. Bucket counts are partially aggregated before the shuffle, so
neither row count nor value skew matters. Each linear pass narrows the range up to 20,000-fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, posexplode

from hearthcast.functions.columns import double_array
from hearthcast.operators.joins import broadcast_if_small, union_with_index
from hearthcast.sources.schemas import create_small_df

N_BUCKETS = 20_000

# Both bucket expressions are monotonically non-decreasing in the value. The logarithmic one uses
# 64 buckets per factor of e, which covers all doubles with fewer than 100,000 buckets.
_INITIAL_BUCKET_EXPR = (
    "signum(value) * rint(64 * (ln(abs(value) + 1e-6) + 14)) AS bucket"
)
_REFINED_BUCKET_EXPR = (
    "if(n_inside > {0}, rint((value - low) / (high - low) * {0}), value) AS bucket"
)


class _MedianSearchState(NamedTuple):
    """Search range for one median: ``n_inside`` values in ``[low, high]`` and ``n_below`` below it."""

    target: int
    low: float = -math.inf
    high: float = math.inf
    n_below: int = 0
    n_inside: int | None = None
    n_values: int | None = None


_SEARCH_SCHEMA = (
    "target int, low double, high double, n_below long, n_inside long, n_values long"
)


def compute_group_medians(
    df: DataFrame,
    n_groups: int,
    columns: Sequence[str],
    nested: bool = False,
    n_buckets: int = N_BUCKETS,
) -> list[dict[str, float]]:
    """Return the median of each column per zero-based ``group_no``, omitting all-null columns.

    All groups and columns share the same passes. Values must be finite or null. For an even count,
    the median is the mean of the two middle values. If ``nested`` is true, groups are cumulative:
    each includes the rows of all earlier groups. Rows are still scanned only once per pass.
    """
    medians: list[dict[str, float]] = [{} for _ in range(n_groups)]
    values_df = df.select(
        "group_no", posexplode(double_array(columns)).alias("place", "value")
    )
    target_group = expr(f"target div {len(columns)}")
    in_group = (
        col("group_no") <= target_group if nested else col("group_no") == target_group
    )
    join_condition = (col("place") == col("target") % len(columns)) & in_group
    resolved: dict[int, float] = {}
    searches = [_MedianSearchState(target) for target in range(n_groups * len(columns))]
    while searches:
        median_buckets = _find_median_buckets(
            _build_histograms(values_df, searches, join_condition, n_buckets)
        )
        resolved |= {
            row.target: row.median for row in median_buckets if row.median is not None
        }
        unresolved = (row for row in median_buckets if row.median is None)
        searches = [
            _MedianSearchState(*(row[name] for name in _MedianSearchState._fields))
            for row in unresolved
        ]
    for target, median in sorted(resolved.items()):
        medians[target // len(columns)][columns[target % len(columns)]] = median
    return medians


def compute_table_medians(
    dfs: Sequence[DataFrame], columns: Sequence[str], n_buckets: int = N_BUCKETS
) -> list[dict[str, float]]:
    """Return exact column medians for each of one or more DataFrames, omitting all-null columns."""
    return compute_group_medians(
        union_with_index(dfs, "group_no"), len(dfs), columns, n_buckets=n_buckets
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each given column, omitting all-null columns."""
    return compute_table_medians([df], columns)[0]


def _build_histograms(
    values_df: DataFrame,
    searches: Sequence[_MedianSearchState],
    join_condition: Column,
    n_buckets: int,
) -> DataFrame:
    """Compute the count, minimum and maximum per search and bucket in one pass.

    First-pass buckets are the same for all groups, so they are aggregated before joining to searches.
    """
    ranges_df = create_small_df(values_df.sparkSession, searches, _SEARCH_SCHEMA)
    ranges_df = broadcast_if_small(ranges_df, len(searches))
    group_cols = ("target", "n_below", "n_values")
    bucket_aggs = map(
        expr, ("count(*) AS n_inside", "min(value) AS low", "max(value) AS high")
    )
    if searches[0].n_inside is not None:
        in_range_df = values_df.join(
            ranges_df, join_condition & expr("value BETWEEN low AND high")
        )
        return in_range_df.groupBy(
            *group_cols, expr(_REFINED_BUCKET_EXPR.format(n_buckets))
        ).agg(*bucket_aggs)
    merge_aggs = map(
        expr, ("sum(n_inside) AS n_inside", "min(low) AS low", "max(high) AS high")
    )
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy("group_no", "place", expr(_INITIAL_BUCKET_EXPR))
        .agg(*bucket_aggs)
        .join(ranges_df.select(*group_cols), join_condition)
        .groupBy(*group_cols, "bucket")
        .agg(*merge_aggs)
    )


def _find_median_buckets(histograms_df: DataFrame) -> list[Row]:
    """Return the bucket containing each search's median, with ``median`` set if it is resolved.

    The median is resolved if the bucket has one distinct value, or if the two middle values are
    the last of one bucket and the first of the next.
    """
    target_window = Window.partitionBy("target")
    cumulative_count = col("n_below") + F.sum("n_inside").over(
        target_window.orderBy("bucket")
    )
    total_count = coalesce("n_values", F.sum("n_inside").over(target_window))
    return (
        histograms_df.withColumns(
            {"n_through": cumulative_count, "n_values": total_count}
        )
        .filter("2 * n_through >= n_values AND 2 * (n_through - n_inside) <= n_values")
        .groupBy("target", "n_values")
        .agg(
            expr("min(low) AS low"),
            expr("max(high) AS high"),
            expr("min(n_through - n_inside) AS n_below"),
            expr("sum(n_inside) AS n_inside"),
            expr(
                "if(min(high) <= max(low), min(high) / 2 + max(low) / 2, NULL) AS median"
            ),
        )
        .collect()
    )
