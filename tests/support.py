"""Test data builders and assertion helpers."""

from datetime import date, timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from hearthcast.definitions import load_sql_definitions
from hearthcast.models.history import PanelDataset
from hearthcast.settings import PREDICTORS, BacktestSchedule
from hearthcast.sources import schemas
from hearthcast.sources.schemas import to_ddl, create_small_df
from hearthcast.sources.sheets import Sheet
from hearthcast.sources.tables import SHEET_TABLES, Sources

NAN, INF = float("nan"), float("inf")
FIRST_SATURDAY = date(2020, 1, 4)
TABLES = (
    *SHEET_TABLES.values(),
    "macro_series",
    "region_releases",
    "forecast_log",
    "series_files",
    "sheet_files",
)

SYNTHETIC_PREDICTORS = ("signal", "noise", "steady")
SYNTHETIC_SCHEDULE = BacktestSchedule(start=40, step=25)


def week(number):
    return FIRST_SATURDAY + timedelta(weeks=int(number))


def make_weekly_df(spark, region_id=1, **columns):
    """Build a single-region DataFrame on consecutive Saturdays from a list of values per column."""
    rows = [
        (region_id, week(i), *values) for i, values in enumerate(zip(*columns.values()))
    ]
    schema = "region_id bigint, obs_date date, " + ", ".join(
        f"{name} double" for name in columns
    )
    return create_small_df(spark, rows, schema)


def collect_columns(df, *sort_cols):
    """Collect a DataFrame into a dict of lists keyed by column name, sorted by ``sort_cols``."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pydict()


def collect_columns_by_week(df):
    return collect_columns(df, "region_id", "obs_date")


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def make_sheet(spark, measure, values_by_region):
    """Build a wide-format ``Sheet`` from ``{region_id: {date: value}}``."""
    days = sorted({day for values in values_by_region.values() for day in values})
    schema = ", ".join(
        ["region_id bigint", *(f"d_{day:%Y_%m_%d} double" for day in days)]
    )
    rows = [
        (region_id, *map(values.get, days))
        for region_id, values in values_by_region.items()
    ]
    return Sheet.of(measure, create_small_df(spark, rows, schema))


def make_sources(spark, macro=(), **measures):
    """Build ``Sources`` for a single region from a ``{date: value}`` mapping per measure."""
    sheets = {
        measure: make_sheet(spark, measure, {1: by_date})
        for measure, by_date in measures.items()
    }
    return Sources(sheets, create_small_df(spark, macro, to_ddl(schemas.MACRO_SCHEMA)))


def make_synthetic_rows(n_regions=6, n_weeks=100):
    """Generate weekly data with some missing values, where ``signal`` strongly predicts the label."""
    rng = np.random.default_rng(7)
    n_rows = n_regions * n_weeks
    signal = rng.normal(size=n_rows)
    pdf = pd.DataFrame(
        {
            "region_id": np.repeat(np.arange(n_regions), n_weeks),
            "obs_date": list(map(week, np.tile(np.arange(n_weeks), n_regions))),
            "went_up": (signal + 0.3 * rng.normal(size=n_rows) > 0.2).astype(np.int32),
            "signal": signal,
            "noise": rng.normal(size=n_rows),
            "steady": 1.0,
        }
    )
    pdf.loc[rng.random(n_rows) < 0.05, "signal"] = np.nan
    pdf.loc[rng.random(n_rows) < 0.05, "noise"] = np.nan
    return pdf


def make_synthetic_history(spark, pdf=None, schedule=SYNTHETIC_SCHEDULE):
    table = pa.Table.from_pandas(
        make_synthetic_rows() if pdf is None else pdf, preserve_index=False
    )
    return PanelDataset(spark.createDataFrame(table), SYNTHETIC_PREDICTORS, schedule)


def mcc(predictions):
    """Compute the Matthews correlation coefficient as the Pearson correlation of binary columns."""
    return (
        predictions["prediction"]
        .astype(float)
        .corr(predictions["went_up"].astype(float))
    )


def run_reference_sql(name, data_dir, **views):
    """Run a SQL definition in DuckDB. ``views`` override input tables with SQL over ``{table}``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            view_sql = views.get(table, "FROM {table}").format(
                table=f"'{data_dir}/{table}.parquet'"
            )
            connection.sql(f"CREATE VIEW {table} AS {view_sql}")
        return pa.table(connection.sql(load_sql_definitions()[name]))


def assert_same_table(actual, expected):
    """Assert equal schemas and rows, ignoring row order and comparing floats to ten digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    names = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    sort_keys = [(name, "ascending") for name in names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-10, 1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, columns):
    tables = (
        pa.Table.from_pandas(pdf[columns], preserve_index=False)
        for pdf in (actual, expected)
    )
    actual, expected = tables
    assert_same_table(actual, expected.cast(actual.schema))


def get_leak_free_test_rows(features):
    """Return the leak-free backtest's test rows with their fold, training size and last training date."""
    is_complete = features[list(PREDICTORS)].notna().all(axis=1)
    first_date = features.obs_date[is_complete].min()
    pdf = features.assign(usable=is_complete & features.went_up.notna())
    pdf = pdf[pdf.adj_price.notna() & (pdf.obs_date >= first_date)]
    date_index = pdf.obs_date.rank(method="dense").astype(int) - 1
    test_pdf = pdf[date_index >= 260].assign(fold=(date_index - 260) // 52)
    train_dates = {
        f: pdf.obs_date[pdf.usable & (date_index < 247 + 52 * f)]
        for f in set(test_pdf.fold)
    }
    return test_pdf.assign(
        n_train=test_pdf.fold.map(
            {fold: len(days) for fold, days in train_dates.items()}
        ),
        train_last_date=test_pdf.fold.map(
            {fold: days.max() for fold, days in train_dates.items()}
        ),
    )
