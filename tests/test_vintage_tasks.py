"""Test that merging releases scales by increasing task count rather than task size."""

from datetime import datetime, time

from hearthcast.operators.releases import compute_as_of_updates
from hearthcast.sources.schemas import (
    MACRO_SCHEMA,
    RELEASES_SCHEMA,
    to_ddl,
    create_small_df,
)
from tests.support import collect_sorted_tuples, week


def make_price_releases(spark, records):
    """Build a releases DataFrame from (region ID, observation week, publication week, price) tuples."""
    columns = (
        "release_id",
        "region_id",
        "measure",
        "obs_date",
        "published_at",
        "reading",
    )
    rows = [
        (
            release_id,
            region_id,
            "price",
            week(obs_week),
            datetime.combine(week(published_week), time()),
            price,
        )
        for release_id, (region_id, obs_week, published_week, price) in enumerate(
            records
        )
    ]
    return create_small_df(
        spark, rows, to_ddl({name: RELEASES_SCHEMA[name] for name in columns})
    )


def test_week_revised_across_partitions_produces_one_update(spark):
    revisions = [(1, 0, 0, float(i)) for i in range(30)]
    releases_df = make_price_releases(
        spark, [*revisions, (1, 1, 1, 50.0), (1, 0, 2, 60.0)]
    ).repartition(5)
    updates_df = compute_as_of_updates(releases_df, [week(0), week(1), week(2)]).select(
        "known_on", "reading"
    )
    assert set(collect_sorted_tuples(updates_df)) == {
        (week(0), 29.0),
        (week(1), 50.0),
        (week(2), 50.0),
    }
    assert updates_df.count() == 3
