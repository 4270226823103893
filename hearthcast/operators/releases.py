"""Validate the release feed, summarize its revisions and build point-in-time views of it."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    get,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from hearthcast.concurrency import estimate_num_partitions
from hearthcast.functions.dates import date_array, week_end
from hearthcast.functions.numeric import finite_or_null, relative_change
from hearthcast.functions.series import series_window, expanding_window
from hearthcast.operators.standing import RELEASE_ORDER, clean_releases
from hearthcast.settings import MEASURES, OBSERVATION_KEY, SERIES_KEY


def flag_invalid_releases(releases: DataFrame) -> DataFrame:
    """Deduplicate releases, adding ``n_copies`` and a rejection ``reason`` (null if valid)."""
    obs_date = col("obs_date")
    measure = col("measure")
    reading = col("reading")
    period_end = when(measure == "price", week_end(obs_date)).otherwise(
        last_day(obs_date)
    )
    reason = (
        when(obs_date.isNull(), "no_date")
        .when(~measure.isin(*MEASURES), "unknown_measure")
        .when(obs_date != period_end, "off_calendar")
        .when(
            reading.isNotNull() & (finite_or_null(reading).isNull() | (reading < 0)),
            "bad_reading",
        )
        .when(col("published_at").cast("date") < obs_date, "too_early")
    )
    deduplicated = releases.groupBy(*releases.columns).agg(count("*").alias("n_copies"))
    return deduplicated.withColumn("reason", reason)


def build_release_receipts(releases: DataFrame) -> DataFrame:
    """Return each distinct release's publication week, delay in days and missing-value flag."""
    published_on = col("published_at").cast("date")
    return releases.select(
        week_end(published_on).alias("week_end"),
        "release_id",
        "measure",
        datediff(published_on, "obs_date").alias("delay_days"),
        finite_or_null("reading").isNull().alias("is_missing"),
    ).distinct()


def aggregate_weekly_volume(receipts: DataFrame) -> DataFrame:
    """Aggregate release counts, missing-value counts and min/max delay per week and measure."""
    return receipts.groupBy("week_end", "measure").agg(
        count("*").alias("n_releases"),
        count_if("is_missing").alias("n_missing"),
        count_if(col("delay_days").isNull()).alias("n_undated"),
        F.min("delay_days").alias("min_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def summarize_revisions(releases: DataFrame) -> DataFrame:
    """Summarize the number and size of revisions per series.

    Counting changes requires each observation's releases in order, and the feed may be heavily
    skewed towards one observation. The feed is therefore range-partitioned evenly. Each partition
    is aggregated separately, and the partial results are then merged with the same logic.
    """
    valid_releases = (
        clean_releases(releases).filter(col("reading").isNotNull()).distinct()
    )
    initial_runs = valid_releases.repartitionByRange(
        *OBSERVATION_KEY, *RELEASE_ORDER
    ).select(
        *OBSERVATION_KEY,
        *RELEASE_ORDER,
        spark_partition_id().alias("stretch"),
        col("reading").alias("opening"),
        col("reading").alias("closing"),
        lit(1).alias("n_releases"),
        lit(0).alias("n_changes"),
    )
    partition_runs = _merge_release_runs(
        initial_runs, [*OBSERVATION_KEY, "stretch"], RELEASE_ORDER
    )
    return (
        _merge_release_runs(partition_runs, OBSERVATION_KEY, ["stretch"])
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_observations"),
            F.sum("n_releases").alias("n_releases"),
            F.sum("n_changes").alias("n_changes"),
            count_if(col("closing") != col("opening")).alias("n_revised"),
            F.max(F.abs(relative_change("closing", "opening"))).alias("max_revision"),
        )
    )


def _merge_release_runs(
    runs: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive runs of releases into one, counting changes at run boundaries.

    Uses running totals over the sorted rows, so tasks need no hash table in addition to the sort.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_flags = {
        "changed": col("opening") != lag("closing").over(key_window),
        "is_last": lead("n_releases").over(key_window).isNull(),
    }
    running_window = expanding_window(key_window)
    totals = {
        "opening": first("opening").over(running_window),
        "n_releases": F.sum("n_releases").over(running_window),
        "n_changes": F.sum("n_changes").over(running_window)
        + count_if("changed").over(running_window),
    }
    with_totals = runs.withColumns(boundary_flags).withColumns(totals)
    return with_totals.filter("is_last").select(*keys, "closing", *totals)


def compute_as_of_updates(
    releases: DataFrame, weeks: Sequence[date], num_partitions: int | None = None
) -> DataFrame:
    """Return each series' latest known reading as of each of ``weeks`` in which it had a release.

    A release is known once both its observation date and publication date are reached. The latest
    known observation takes precedence, so a revision to an older date never replaces a newer one.

    ``num_partitions`` defaults to an estimate based on the feed's row count. Releases are
    pre-aggregated per input split, so a heavily revised week does not skew a single task.
    """
    num_partitions = num_partitions or estimate_num_partitions(
        releases.sparkSession, releases.count()
    )
    known_from = greatest("obs_date", col("published_at").cast("date"))
    release_struct = struct("obs_date", *RELEASE_ORDER, "reading")
    week_window = series_window(*SERIES_KEY, time="known_on")
    return (
        clean_releases(releases)
        .filter(col("reading").isNotNull() & col("measure").isin(*MEASURES))
        .filter(known_from <= lit(max(weeks, default=None)).cast("date"))
        .withColumn("known_on", _first_week_on_or_after(known_from, weeks))
        .withColumn("split", spark_partition_id())
        .repartition(num_partitions, *SERIES_KEY, "split")
        .groupBy(*SERIES_KEY, "split", "known_on")
        .agg(F.max(release_struct).alias("news"))
        .repartition(num_partitions, "region_id")
        .withColumn("freshest", F.max("news").over(expanding_window(week_window)))
        .withColumn("next_news_on", lead("known_on").over(week_window))
        .filter(~col("known_on").eqNullSafe(col("next_news_on")))
        .select(*SERIES_KEY, "known_on", "freshest.*")
    )


def forward_fill_weekly(updates: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Forward-fill each :func:`compute_as_of_updates` row weekly until the series' next update."""
    all_weeks = date_array(weeks)
    week_window = series_window(*SERIES_KEY, time="known_on")
    n_weeks = lead("week_no", 1, len(weeks) + 1).over(week_window) - col("week_no")
    return (
        updates.withColumn(
            "week_no", array_position(all_weeks, col("known_on")).cast("int")
        )
        .withColumn("n_weeks", n_weeks)
        .withColumn("known_on", explode(F.slice(all_weeks, "week_no", "n_weeks")))
        .select(*updates.columns, datediff("known_on", "obs_date").alias("age_days"))
    )


def _first_week_on_or_after(date_col: Column, weeks: Sequence[date]) -> Column:
    """Return the first of the ascending ``weeks`` on or after ``date_col``, via a daily lookup."""
    if not weeks:
        return lit(None).cast("date")
    days = (weeks[0] + timedelta(n) for n in range((weeks[-1] - weeks[0]).days + 1))
    lookup = date_array([weeks[bisect_left(weeks, day)] for day in days])
    return get(lookup, greatest(datediff(date_col, lit(weeks[0])), lit(0)))
