from datetime import date, datetime
from types import SimpleNamespace

import pandas as pd
import pytest

from hearthcast.plans.ingest.releases import validate_releases
from hearthcast.plans.ingest.sheets import unpivot_sheets
from hearthcast.session import get_shared_dir
from hearthcast.sources import schemas, storage
from hearthcast.sources.schemas import SourceError, to_ddl, create_small_df
from hearthcast.sources.tables import read_sheets
from tests.support import collect_sorted_tuples

SCHEMA = {"key": "string", "value": "int"}


def make_key_value_df(spark, **values):
    return create_small_df(spark, values.items(), to_ddl(SCHEMA))


def test_every_release_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    quarantined_df = validate_releases(spark, odd_dir, str(tmp_path)).select(
        "release_id"
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted_releases").select(
        "release_id"
    )
    feed_df = spark.read.parquet(f"{odd_dir}/region_releases.parquet").select(
        "release_id"
    )
    assert collect_sorted_tuples(
        accepted_df.union(quarantined_df)
    ) == collect_sorted_tuples(feed_df.distinct())


def test_conflicting_releases_with_same_id_fail_validation(spark, tmp_path):
    conflicting_rows = [
        (1, 1, "rent", date(2020, 1, 31), x, datetime(2021, 1, 1)) for x in (1.0, 2.0)
    ]
    feed_df = create_small_df(spark, conflicting_rows, to_ddl(schemas.RELEASES_SCHEMA))
    feed_df.write.parquet(f"{tmp_path}/region_releases.parquet")
    with pytest.raises(SourceError, match="1 distinct ids"):
        validate_releases(spark, str(tmp_path))


def test_unpivot_sheets_is_idempotent_and_partitions_by_measure(
    spark, data_dir, tmp_path
):
    unpivot_sheets(spark, data_dir, str(tmp_path))
    unpivot_sheets(spark, data_dir, str(tmp_path))
    rent_sheet = read_sheets(spark, data_dir, ["rent"])["rent"]
    partition_df = spark.read.parquet(f"{tmp_path}/readings/measure=rent")
    assert partition_df.count() == rent_sheet.rows.count() * len(rent_sheet.dates)


def test_staging_tables_are_written_to_checkpoint_dir(spark):
    files = storage.stage_to_disk(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises_runtime_error(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
