from datetime import date

import pytest
from pyspark.sql.functions import col

from hearthcast.operators.alignment import (
    build_filled_panel,
    build_point_in_time_panel,
    build_sparse_panel,
)
from hearthcast.operators.macro import DailyMacro
from hearthcast.plans.inputs import build_point_in_time_features
from hearthcast.settings import PREDICTORS, ROW_KEY
from hearthcast.sources import schemas
from hearthcast.sources.schemas import to_ddl, create_small_df
from hearthcast.sources.tables import read_sources
from tests.support import (
    NAN,
    assert_same_table,
    collect_columns_by_week,
    make_sources,
    week,
    make_weekly_df,
)

FEBRUARY = [date(2020, 2, day) for day in (1, 8, 15, 22, 29)]


@pytest.fixture(scope="module")
def february(spark):
    return make_sources(
        spark,
        macro=[("cpi", date(2020, 2, 1), 200.0), ("unrate", date(2020, 2, 2), 4.0)],
        price=dict.fromkeys(FEBRUARY, 1.0),
        home_value={date(2020, 2, 29): 20.0},
        rent={date(2020, 1, 31): 10.0, date(2020, 2, 29): 20.0},
        inventory={},
    )


def test_filled_panel_adds_release_dates_and_backfills(february):
    panel = collect_columns_by_week(build_filled_panel(february))
    assert panel["obs_date"] == sorted([*FEBRUARY, date(2020, 2, 3)])
    assert panel["price"] == [1, None, 1, 1, 1, 1]
    assert panel["home_value"] == [20, None, 20, 20, 20, 20]
    assert panel["cpi"] == [200] * 6
    assert panel["rent"] == [20] * 6
    assert panel["unrate"] == panel["inventory"] == [None] * 6


def test_point_in_time_panel_has_no_lookahead(february):
    panel = collect_columns_by_week(build_point_in_time_panel(february))
    assert panel["obs_date"] == FEBRUARY
    assert panel["home_value"] == [None, None, None, None, 20]
    assert panel["cpi"] == [None, 200, 200, 200, 200]
    assert panel["rent"] == [10, 10, 10, 10, 20]
    assert panel["unrate"] == [None, 4, 4, 4, 4]


def test_sparse_panel_is_empty_without_matching_home_value_month(spark):
    macro = [(name, date(2020, 1, 1), 1.0) for name in ("interest", "vacancy", "cpi")]
    sources = make_sources(
        spark, macro, price={week(0): 1.0}, home_value={date(2019, 1, 31): 1.0}
    )
    assert build_sparse_panel(sources).count() == 0


def test_point_in_time_features_are_unaffected_by_future_data(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    cutoff_date = date(2021, 6, 30)
    full_df, truncated_df = (
        build_point_in_time_features(inputs)
        .filter(col("obs_date") <= cutoff_date)
        .select(*ROW_KEY, *PREDICTORS)
        for inputs in (sources, sources.until(cutoff_date))
    )
    assert_same_table(truncated_df.toArrow(), full_df.toArrow())


@pytest.mark.parametrize(
    ("figures", "expected"),
    [
        ([], [None] * 4),
        (
            [("cpi", date(2020, 1, 9), 1.0), ("cpi", date(2020, 1, 16), NAN)],
            [None, 1, 1, 1],
        ),
    ],
)
def test_macro_values_are_forward_filled_past_last_date(spark, figures, expected):
    macro = DailyMacro.of(create_small_df(spark, figures, to_ddl(schemas.MACRO_SCHEMA)))
    assert (
        collect_columns_by_week(
            macro.attach(make_weekly_df(spark, price=[1, 2, 3, 4]))
        )["cpi"]
        == expected
    )
