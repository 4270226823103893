"""Deduplicate feeds containing revisions and redeliveries to the latest row per key.

Deduplication uses an aggregate, so each task keeps one row per key before the shuffle. This avoids
skew from frequently revised regions or heavily duplicated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    unix_date,
)

from hearthcast.functions.columns import quoted
from hearthcast.functions.numeric import finite_or_null
from hearthcast.operators.joins import MAX_BROADCAST_ROWS
from hearthcast.settings import FORECAST_KEY, OBSERVATION_KEY

RELEASE_ORDER = ("published_at", "release_id")
FORECAST_ORDER = ("issued_at", "forecast_id")

_NULL_ID_SENTINEL = -(2**63) - 1

# Over 30,000 years: exceeds any valid timestamp, yet the packed sort key still fits in a decimal.
_MAX_MICROS = 10**18


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls ranked lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")


def get_latest_by_date(
    df: DataFrame, keys: Sequence[str], date_col: str = "obs_date"
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but by date. Avoids a sort for fixed-width columns."""
    sort_key = _date_sort_key(date_col)
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(max_by(name, sort_key).alias(name) for name in value_cols)
    )


def prefilter_latest_candidates(
    df: DataFrame, key: str, date_col: str = "obs_date"
) -> DataFrame:
    """Drop rows that cannot affect :func:`get_latest_by_date`. Scans ``df`` three times.

    Active series all share the same end date, so only the end dates of the other series are
    broadcast. If even those exceed the broadcast limit, ``df`` is returned unfiltered.
    """
    sort_key = _date_sort_key(date_col)
    end_dates = df.groupBy(col(key).alias("end_key")).agg(
        F.max(sort_key).alias("end_rank")
    )
    most_common_end, n_other_ends = (
        end_dates.groupBy("end_rank")
        .count()
        .agg(max_by("end_rank", "count"), F.sum("count") - F.max("count"))
        .first()
    )
    if most_common_end is None or n_other_ends > MAX_BROADCAST_ROWS:
        return df
    other_ends = broadcast(end_dates.filter(col("end_rank") != most_common_end))
    return (
        df.join(other_ends, col(key) == col("end_key"), "left")
        .filter(
            col(key).isNull() | (sort_key == coalesce("end_rank", lit(most_common_end)))
        )
        .drop("end_key", "end_rank")
    )


def _date_sort_key(date_col: str) -> Column:
    return coalesce(unix_date(date_col), lit(-(2**31)))


def get_latest_by_timestamp(
    df: DataFrame, keys: Sequence[str], order_by: tuple[str, str], **extra_aggs: Column
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but by timestamp and then id. Also computes ``extra_aggs``.

    The timestamp and id are packed into one decimal sort key. With fixed-width columns, Spark can
    then use hash aggregation instead of sorting, and prune columns that are unused downstream.
    """
    timestamp_col, id_col = map(quoted, order_by)
    micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_col})"
    high_part = f"least(greatest({micros}, -{_MAX_MICROS}), {_MAX_MICROS})"
    low_part = f"coalesce({id_col}, {_NULL_ID_SENTINEL}BD)"
    with_sort_key = df.withColumn(
        "stated", expr(f"{high_part} * {2**65}BD + {low_part}")
    )
    latest_aggs = {
        name: max_by(name, "stated") for name in df.columns if name not in keys
    }
    return with_sort_key.groupBy(*keys).agg(
        *(agg.alias(n) for n, agg in (latest_aggs | extra_aggs).items())
    )


def clean_releases(releases: DataFrame) -> DataFrame:
    """Drop releases with no observation date and replace NaN and infinite readings with null."""
    return releases.filter(col("obs_date").isNotNull()).select(
        *OBSERVATION_KEY,
        finite_or_null("reading").alias("reading"),
        "release_id",
        "published_at",
    )


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return the latest release per region, measure and date, even if its reading is null."""
    return get_latest_by_timestamp(
        clean_releases(releases), OBSERVATION_KEY, RELEASE_ORDER
    )


def get_latest_readings(releases: DataFrame) -> DataFrame:
    """Return the latest releases as ``region_id``, ``measure``, ``obs_date`` and ``reading``."""
    return get_latest_releases(releases).select(*OBSERVATION_KEY, "reading")


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast with a valid probability per model, region and date."""
    valid = forecast_log.filter(col("p_up").between(0, 1))
    return get_latest_by_timestamp(
        valid.select(*FORECAST_KEY, "p_up", *FORECAST_ORDER),
        FORECAST_KEY,
        FORECAST_ORDER,
    )
