"""Ingest the publisher's feed of initial releases and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when

from hearthcast.concurrency import estimate_num_partitions
from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.operators.releases import flag_invalid_releases
from hearthcast.operators.standing import (
    RELEASE_ORDER,
    clean_releases,
    get_latest_by_timestamp,
    get_latest_releases,
)
from hearthcast.plans.ingest.sheets import sheets_to_readings
from hearthcast.settings import MEASURES, OBSERVATION_KEY
from hearthcast.sources import storage
from hearthcast.sources.feeds import in_time_slices, reading_store
from hearthcast.sources.keyed_table import KeyedTable
from hearthcast.sources.schemas import SourceError
from hearthcast.sources.tables import read_releases, read_sheets


def current_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and the release count for each region, measure and date."""
    releases = clean_releases(read_releases(spark, data_dir)).distinct()
    return get_latest_by_timestamp(
        releases, OBSERVATION_KEY, RELEASE_ORDER, n_releases=count("*")
    )


def validate_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the releases that pass calendar and value validation, and quarantine the rest.

    Returns the quarantined releases, each with its rejection reason.
    """
    feed = read_releases(spark, data_dir)
    # Repartition first: duplicates are rare, so map-side aggregation would buffer a whole split.
    releases = feed.repartition(
        estimate_num_partitions(spark, feed.count()), "release_id"
    )
    with storage.cached(flag_invalid_releases(releases)) as flagged:
        tables = {
            "accepted_releases": flagged.filter(col("reason").isNull()).select(
                *releases.columns
            ),
            "quarantined_releases": flagged.filter(col("reason").isNotNull()),
        }
        target_dir = storage.resolve_output_dir(spark, output_dir, "validate_releases")
        accepted, quarantined = storage.write_tables(spark, tables, target_dir).values()

    n_stored = (
        accepted.select("release_id").union(quarantined.select("release_id")).count()
    )
    n_distinct = releases.select("release_id").distinct().count()
    if n_stored != n_distinct:
        raise SourceError(
            f"stored {n_stored} releases, but the feed has {n_distinct} distinct ids"
        )
    return quarantined.select("release_id", *OBSERVATION_KEY, "reason", "n_copies")


def merge_releases(store: KeyedTable, releases: DataFrame) -> None:
    """Upsert a batch of releases into the readings table. Older ones never overwrite newer ones."""
    changes = get_latest_releases(releases.filter(col("measure").isin(*MEASURES)))
    store.upsert(changes, store.next_batch())


def upsert_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Update the readings table incrementally from the feed, instead of re-downloading the sheets.

    The table is seeded from the sheets, and any release takes precedence over a seeded value.
    ``status`` compares each stored row with that initial snapshot.
    """
    target_dir = storage.resolve_output_dir(spark, output_dir, "upsert_releases")
    store = reading_store(spark, target_dir)
    null_release_cols = {
        name: lit(None).cast(store.layout[name]) for name in store.precedence
    }
    store.upsert(
        sheets_to_readings(read_sheets(spark, data_dir).values()).withColumns(
            null_release_cols
        ),
        0,
    )
    for batch in in_time_slices(
        read_releases(spark, data_dir), "published_at", n_batches
    ):
        merge_releases(store, batch)

    initial_snapshot = store.read(before=1).select(
        *OBSERVATION_KEY, struct("reading").alias("cell")
    )
    status = (
        when(col("cell").isNull(), "inserted")
        .when(col("release_id").isNull(), "kept")
        .when(col("reading").eqNullSafe(col("cell.reading")), "confirmed")
        .otherwise("updated")
    )
    return (
        store.read()
        .join(with_shuffle_hint(initial_snapshot), list(OBSERVATION_KEY), "left")
        .select(*OBSERVATION_KEY, "reading", "release_id", status.alias("status"))
    )
