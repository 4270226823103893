"""Build a copy of the sample tables with synthetic edge-case rows added."""

from datetime import date, datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

from hearthcast.sources.tables import SHEET_TABLES
from tests.support import INF, NAN, TABLES

NATION_ID = 1000
EMPTY_ID = 1
WILD_ID = 2
PRICE_ONLY_ID = 3
UNPRICED_ID = 4
UNLISTED_ID = 5
NOON = datetime(2022, 6, 8, 12)

MACRO_ROWS = [
    ("cpi", date(2021, 3, 18), 0.0),
    ("cpi", date(2012, 6, 1), None),
    ("CPI", date(2019, 5, 17), 1.0),
    ("interest", date(2019, 5, 14), INF),
    ("unrate", date(2022, 1, 15), 0.0),
    ("unrate", date(2022, 1, 15), 0.0),
    ("vacancy", date(2031, 1, 1), -3.0),
]

# (region_id, measure, obs_date, reading, published_at). Release IDs increase in list order.
RELEASE_ROWS = [
    (WILD_ID, "price", date(2022, 6, 4), 100.0, NOON),
    (WILD_ID, "price", date(2022, 6, 4), 200.0, NOON),
    (WILD_ID, "price", date(2022, 6, 4), 300.0, NOON - timedelta(microseconds=1)),
    (WILD_ID, "price", date(2022, 9, 3), 0.0, NOON),
    (WILD_ID, "price", date(2022, 12, 3), -5.0, datetime(2022, 12, 3, 23, 59, 59)),
    (WILD_ID, "price", date(1999, 1, 2), 7.0, datetime(1999, 1, 3)),
    (WILD_ID, "price", date(2040, 1, 7), 9.0, NOON),
    (WILD_ID, "price", date(2040, 1, 7), None, NOON + timedelta(days=400)),
    (WILD_ID, "home_value", date(2022, 6, 29), 50.0, NOON),
    (WILD_ID, "home_value", date(2022, 6, 30), NAN, NOON),
    (WILD_ID, "home_value", date(2022, 9, 3), 0.0, NOON),
    (WILD_ID, "rent", None, 1.0, NOON),
    (WILD_ID, "price ", date(2022, 6, 4), 1.0, NOON),
    (WILD_ID, "", date(2022, 6, 4), -INF, NOON),
    (UNLISTED_ID, "inventory", date(2020, 2, 29), None, NOON),
    *(
        (
            NATION_ID,
            "rent",
            date(2021, 1, 31),
            float(i // 3 % 4),
            NOON + timedelta(i // 500),
        )
        for i in range(3000)
    ),
]

# (model, region ID, observation date, probability, issue timestamp)
FORECAST_ROWS = [
    ("desk_forest", WILD_ID, date(2022, 6, 4), 0.25, NOON),
    ("desk_booster", WILD_ID, date(2022, 6, 4), 0.75, NOON),
    ("desk_booster", WILD_ID, date(2022, 6, 4), NAN, NOON + timedelta(days=900)),
    ("Desk_Forest", NATION_ID, date(2016, 1, 2), 0.9, NOON),
    ("désk", NATION_ID, date(2022, 6, 4), 0.1, NOON),
    ("désk", NATION_ID, date(2022, 6, 4), 1.0, NOON),
    *(
        ("edges", NATION_ID, date(2022, 1, 1) + timedelta(weeks=i), i * 5 / 100, NOON)
        for i in range(-1, 22)
    ),
]

SERIES_TEXTS = [
    None,
    "\N{BYTE ORDER MARK}\r\n\n",
    "observation_date,LONELY",
    "observation_date,\n2020-01-01,1",
    "Observation_Date,X\n2020-01-01,1",
    '\n"observation_date", "X"Y \n2020-02-30,1\n0000-01-01,1\n2020-1-1,1\n \n2020-01-01',
    '\N{BYTE ORDER MARK}observation_date," A,B "\r\n2020-01-01,1.\r\n\r\n2020-01-01,-.5e1\r\n'
    '2020-01-02,1e999\n2020-01-03,0x10\n2020-01-04,"1,2"\n2020-01-05,٣\n2020-01-06,1,2\n'
    '2020-01-07,""\n2020-01-08,1f',
]
SHEET_TEXTS = [
    "",
    "RegionID,RegionName\n1,a",
    "RegionID,RegionName,2020-01-31,2020-01-31\n1,a,1,2",
    "RegionID,RegionName,2020-02-30\n1,a,1",
    "RegionID,RegionName,2020-01-31\nx,a,1\n-1,a,1\n1234567890123456789,a,1\n1,a",
    '2020-02-29,StateName,RegionName,2020-01-31,RegionID\n1,,"Él ""Big"", QEL",n/a,007\n,Z,,2,8\n'
    + "3,Z,again,4,9\n" * 200,
]


def _make_sheet_rows(table_name, n_dates):
    values = cycle(
        [120.0, 90.0, 0.0, 150.0, 150.0, INF, 130.0, -40.0, NAN, 110.0, None]
    )
    rows = [
        (EMPTY_ID, 0, "Nationwide ", "city", None, *[None] * n_dates),
        (
            WILD_ID,
            9,
            "nationwide",
            "city",
            "QEL",
            *(next(values) for _ in range(n_dates)),
        ),
    ]
    unmatched_id = PRICE_ONLY_ID if table_name == "price_sheet" else UNPRICED_ID
    return [*rows, (unmatched_id, 9, 'A "B", C', "msa", "QEL", *[100.0] * n_dates)]


def write_edge_case_dataset(source_dir, target_dir):
    releases = [(-10_000 + i, *row, None) for i, row in enumerate(RELEASE_ROWS)]
    forecasts = [(-10_000 + i, *row) for i, row in enumerate(FORECAST_ROWS)]
    extra_rows = {
        "macro_series": MACRO_ROWS,
        "region_releases": releases + releases[:20] * 3,
        "forecast_log": forecasts * 2,
        "series_files": [
            (-i, "odd.csv", NOON, text) for i, text in enumerate(SERIES_TEXTS, 1)
        ],
        "sheet_files": [
            (-i, "odd.csv", NOON, text) for i, text in enumerate(SHEET_TEXTS, 1)
        ],
    }
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        is_sheet = name in SHEET_TABLES.values()
        rows = (
            _make_sheet_rows(name, table.num_columns - 5)
            if is_sheet
            else extra_rows[name]
        )
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        table = pa.concat_tables([pa.Table.from_pylist(records, table.schema), table])
        columns = table.column_names[::-1] if is_sheet else table.column_names
        pq.write_table(table.select(columns), target_dir / f"{name}.parquet")
