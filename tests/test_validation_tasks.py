"""Test that validation scales to larger feeds by increasing task count rather than task size."""

from datetime import datetime

from hearthcast.plans.ingest.releases import validate_releases
from hearthcast.sources.schemas import RELEASES_SCHEMA, to_ddl, create_small_df
from tests.support import collect_sorted_tuples, week


def test_validation_task_count_scales_with_feed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hearthcast.concurrency.ROWS_PER_TASK", 40)
    columns = (
        "release_id",
        "region_id",
        "measure",
        "obs_date",
        "published_at",
        "reading",
    )
    rows = [(i, 1, "price", week(0), datetime(2020, 3, 1), i - 1.0) for i in range(400)]
    releases_df = create_small_df(
        spark, rows * 2, to_ddl({name: RELEASES_SCHEMA[name] for name in columns})
    )
    releases_df.write.parquet(f"{tmp_path}/region_releases.parquet")

    quarantined_df = validate_releases(spark, str(tmp_path), f"{tmp_path}/out")
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted_releases")
    assert collect_sorted_tuples(quarantined_df.select("reason", "n_copies")) == [
        ("bad_reading", 2)
    ]
    assert (accepted_df.count(), len(accepted_df.inputFiles())) == (399, 20)
