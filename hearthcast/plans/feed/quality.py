"""Data quality reports on the coverage and revisions of the feed's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators.readings import compute_coverage, compute_monthly_profile
from hearthcast.operators.releases import summarize_revisions
from hearthcast.plans.feed.series import read_latest_readings
from hearthcast.sources.tables import read_releases


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date range and longest gaps, to show how much filling would impute."""
    return compute_coverage(read_latest_readings(spark, data_dir))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of revisions to each series since initial publication."""
    return summarize_revisions(read_releases(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the region count and the distribution of readings per measure and month."""
    return compute_monthly_profile(read_latest_readings(spark, data_dir))
