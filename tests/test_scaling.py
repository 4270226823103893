"""Tests for the physical plan properties that let queries scale to large and skewed input."""

import re
from datetime import date, datetime
from itertools import combinations, product

import pytest

from hearthcast.operators.joins import (
    MAX_BROADCAST_ROWS,
    MAX_ISIN_KEYS,
    broadcast_if_small,
    semi_join,
)
from hearthcast.operators.releases import summarize_revisions
from hearthcast.operators.standing import get_latest_by_timestamp
from hearthcast.plans.evaluation.returns import signal_returns
from hearthcast.plans.evaluation.scores import prediction_outcomes
from hearthcast.plans.feed.series import (
    asof_join,
    lag_features,
    month_join,
    vintage_panel,
)
from hearthcast.plans.ingest.sheets import national_series
from hearthcast.plans.inputs import build_standard_features
from hearthcast.plans.panel.audits import label_audit
from hearthcast.sources.downloads import SeriesCsvFiles
from hearthcast.sources.schemas import (
    DOWNLOADS_SCHEMA,
    RELEASES_SCHEMA,
    to_ddl,
    create_small_df,
)
from hearthcast.sources.tables import read_sources


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_features_shuffle_only_before_unpivot_and_sort_once(spark, data_dir, plan_of):
    plan = plan_of(build_standard_features(read_sources(spark, data_dir)))
    plan_after_unpivot = plan[: plan.index("Generate inline")]
    assert "Exchange" not in plan_after_unpivot
    assert plan_after_unpivot.count("Sort [") == 1
    assert plan.count("Exchange hashpartitioning(region_id") == 4


@pytest.mark.parametrize(
    "query",
    [
        asof_join,
        month_join,
        vintage_panel,
        label_audit,
        prediction_outcomes,
        signal_returns,
    ],
)
def test_plan_broadcasts_only_date_tables_and_avoids_python_udfs(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    broadcast_keys = re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)\]", plan)
    assert all(re.fullmatch(r"(obs_date|macro_day)#\d+", key) for key in broadcast_keys)


def test_asof_join_scans_feed_once_and_uses_single_window(spark, data_dir, plan_of):
    plan = plan_of(asof_join(spark, data_dir))
    assert plan.count("FileScan parquet [release_id") == 1
    assert len(re.findall(r"- Window .*\[region_id", plan)) == 1


def test_prediction_outcomes_unpivots_price_panel_once(spark, data_dir, plan_of):
    assert plan_of(prediction_outcomes(spark, data_dir)).count("Generate inline") == 1


def test_feed_is_partially_aggregated_before_first_shuffle(spark, data_dir, plan_of):
    plan = plan_of(lag_features(spark, data_dir))
    assert "partial_max_by" in plan[plan.rindex("Exchange") :]
    assert "footnote" not in plan and "SortAggregate" not in plan


def test_composite_sort_key_orders_extreme_and_null_timestamps_and_ids(spark):
    noon = datetime(2020, 9, 27, 12)
    timestamps = (None, datetime.min, noon, noon.replace(microsecond=1), datetime.max)
    ranked_keys = enumerate(product(timestamps, (None, -(2**63), 0, 2**63 - 1)))
    pairs = dict(enumerate(combinations(ranked_keys, 2)))
    rows = [
        (key, rank, *sort_key)
        for key, pair in pairs.items()
        for rank, sort_key in reversed(pair)
    ]
    df = create_small_df(spark, rows, "key int, rank int, at timestamp_ntz, id bigint")
    latest_df = get_latest_by_timestamp(df, ["key"], ("at", "id")).select("key", "rank")
    assert dict(latest_df.collect()) == {
        key: later[0] for key, (_, later) in pairs.items()
    }


def test_region_filter_is_pushed_down_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(national_series(spark, data_dir))
    assert plan.count("EqualTo(region_name,Nationwide)") == 4
    assert "Exchange" not in plan


def test_table_above_row_threshold_is_not_broadcast(spark, plan_of):
    right_df = broadcast_if_small(spark.range(5), MAX_BROADCAST_ROWS + 1)
    assert "Broadcast" not in plan_of(spark.range(5).join(right_df, "id"))


@pytest.mark.parametrize("n_keys", [0, MAX_ISIN_KEYS, MAX_ISIN_KEYS + 1])
def test_semi_join_returns_all_matches_with_filter_or_join_strategy(
    spark, plan_of, n_keys
):
    matched_df = semi_join(spark.range(1000), spark.range(n_keys))
    assert ("LeftSemi" in plan_of(matched_df)) == (n_keys > MAX_ISIN_KEYS)
    assert matched_df.count() == n_keys


def test_reads_every_line_of_large_file(spark):
    n_lines = 300_000
    text = "observation_date,X\n" + "2020-01-01,1\n" * n_lines
    files_df = create_small_df(
        spark, [(1, "long.csv", None, text)], to_ddl(DOWNLOADS_SCHEMA)
    )
    line_stats_df = (
        SeriesCsvFiles(files_df)
        .readings()
        .selectExpr("count(DISTINCT line_no)", "max(line_no)")
    )
    assert tuple(line_stats_df.first()) == (n_lines, n_lines)


def test_summarize_revisions_avoids_per_observation_hash_aggregate(spark, plan_of):
    readings = enumerate([1.0, 2.0, 2.0, 1.5])
    rows = [
        (i, 1, "rent", date(2020, 1, 31), datetime(2020, 3, 1), value)
        for i, value in readings
    ]
    columns = (
        "release_id",
        "region_id",
        "measure",
        "obs_date",
        "published_at",
        "reading",
    )
    releases_df = create_small_df(
        spark, rows * 2, to_ddl({name: RELEASES_SCHEMA[name] for name in columns})
    )
    summary_df = summarize_revisions(releases_df)
    assert not re.search(
        r"HashAggregate\(keys=\[[^]]*obs_date.*functions=\[\w", plan_of(summary_df)
    )
    assert tuple(summary_df.first()) == (1, "rent", 1, 4, 2, 1, 0.5)
