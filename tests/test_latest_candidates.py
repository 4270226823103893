"""Test prefiltering stored history to each region's latest week before comparing wide rows."""

import pytest

from hearthcast.operators.standing import (
    prefilter_latest_candidates,
    get_latest_by_date,
)
from hearthcast.sources.schemas import create_small_df
from tests.support import week

SCHEMA = "region_id bigint, obs_date date, no int"
LATEST_ROWS = [
    (1, week(5)),
    (2, week(5)),
    (3, week(2)),
    (4, week(9)),
    (5, None),
    (None, week(1)),
]
EARLIER_ROWS = [(1, week(4)), (1, None), (2, week(2)), (3, week(0)), (4, week(5))]


@pytest.mark.parametrize(
    ("bound", "n_kept"), [(4, len(LATEST_ROWS)), (3, len(LATEST_ROWS + EARLIER_ROWS))]
)
def test_prefilter_keeps_latest_row_per_region_regardless_of_end_date(
    spark, monkeypatch, bound, n_kept
):
    monkeypatch.setattr("hearthcast.operators.standing.MAX_BROADCAST_ROWS", bound)
    df = create_small_df(
        spark, [(*row, i) for i, row in enumerate(LATEST_ROWS + EARLIER_ROWS)], SCHEMA
    )
    candidates_df = prefilter_latest_candidates(df, "region_id")
    assert (candidates_df.columns, candidates_df.count()) == (df.columns, n_kept)
    latest_rows = get_latest_by_date(candidates_df, ["region_id"]).collect()
    assert sorted(row.no for row in latest_rows) == list(range(len(LATEST_ROWS)))


def test_empty_input_returns_no_candidates(spark):
    assert prefilter_latest_candidates(
        create_small_df(spark, [], SCHEMA), "region_id"
    ).isEmpty()
