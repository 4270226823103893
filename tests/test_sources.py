"""Tests for the source readers. All CSV content, valid or malformed, is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from hearthcast.plans.ingest.files import read_series_files, read_sheet_files
from hearthcast.sources import schemas
from hearthcast.sources.csv_folder import (
    read_csv_sources,
    read_series_csv,
    read_sheet_csv,
)
from hearthcast.sources.schemas import SourceError, create_small_df
from hearthcast.sources.sheets import Sheet
from hearthcast.sources.tables import read_macro, read_table
from tests.support import collect_columns, collect_sorted_tuples


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("region_id bigint, d_2020_02_30 double", "no real date"),
        ("region_id bigint, notes string", "neither metadata nor"),
        (
            "region_id bigint, d_2020_01_31 string",
            "d_2020_01_31 is string, expected double",
        ),
        ("d_2020_01_31 double", "region_id is missing"),
    ],
)
def test_invalid_sheet_schema_raises_source_error(spark, schema, complaint):
    with pytest.raises(SourceError, match=complaint):
        Sheet.of("rent", create_small_df(spark, [], schema))


def test_missing_table_or_schema_mismatch_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="missing table"):
        read_macro(spark, str(tmp_path))
    invalid_df = create_small_df(spark, [], "series string, obs_date string")
    invalid_df.write.parquet(f"{tmp_path}/macro_series.parquet")
    with pytest.raises(
        SourceError, match="obs_date is string, expected date; reading is missing"
    ):
        read_macro(spark, str(tmp_path))


def test_timezone_aware_timestamps_are_read_as_naive_utc(spark, tmp_path):
    spark.range(1).select(
        timestamp_seconds(lit(1_600_000_000)).alias("at")
    ).write.parquet(f"{tmp_path}/log.parquet")
    df = read_table(spark, str(tmp_path), "log", {"at": "timestamp_ntz"})
    assert df.first().at == datetime(2020, 9, 13, 12, 26, 40)


def test_read_series_files_loads_valid_rows_and_quarantines_bad_records(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    lines = [
        "observation_date,RATE",
        "2020-01-01,4d",
        "2020-13-01,1",
        "x",
        '"2020-02-01", 2.5',
    ]
    (input_dir / "good.csv").write_text("\n".join(lines))
    (input_dir / "error_page.csv").write_text("<html>\nbusy\n</html>")
    (input_dir / "blank +%.csv").write_text("\n")
    (input_dir / "failed.csv").write_text("")
    (input_dir / "notes.txt").write_text("not a download")

    readings_df = read_series_files(spark, str(input_dir), str(output_dir)).drop(
        "file_id"
    )
    assert collect_sorted_tuples(readings_df) == [
        (1, "RATE", date(2020, 1, 1), None),
        (4, "RATE", date(2020, 2, 1), 2.5),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/series_quarantine").drop("file_id")
    ) == [
        ("blank +%.csv", None, None, "empty"),
        ("error_page.csv", None, None, "bad_header"),
        ("failed.csv", None, None, "empty"),
        ("good.csv", 2, "2020-13-01,1", "bad_date"),
        ("good.csv", 3, "x", "field_count"),
    ]


def test_read_sheet_files_parses_date_columns_per_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    long_name = 'a""b,' * 20_000
    (input_dir / "a.csv").write_text(
        f'RegionID,RegionName,2020-01-31\n1,"{long_name}",5\nx,B,6'
    )
    (input_dir / "b.csv").write_text(
        "2021-02-28,RegionName,RegionID,2021-01-31\n7,C,2,"
    )

    readings = collect_columns(
        read_sheet_files(spark, str(input_dir), str(output_dir)), "obs_date"
    )
    assert readings["obs_date"] == [
        date(2020, 1, 31),
        date(2021, 1, 31),
        date(2021, 2, 28),
    ]
    assert readings["reading"] == [5, None, 7]
    assert readings["region_name"] == ['a"b,' * 20_000, "C", "C"]
    assert (
        spark.read.parquet(f"{output_dir}/sheet_quarantine").first().reason
        == "bad_region_id"
    )


def test_read_series_csv_accepts_caller_supplied_series_name(spark, tmp_path):
    (tmp_path / "rate.csv").write_text(
        "observation_date,ANY\n2020-01-02,3.5\n2020-01-09,.\n\n"
    )
    df = read_series_csv(spark, f"{tmp_path}/rate.csv", "interest")
    assert dict(df.dtypes) == schemas.MACRO_SCHEMA
    assert collect_columns(df, "obs_date")["reading"] == [3.5, None]


def test_partially_numeric_values_are_read_as_null(spark, tmp_path):
    lines = ["2020-01-01,4.1d", " 2020-02-01 , 7", '2020-03-01,"1,200.5"']
    (tmp_path / "rate.csv").write_text(
        "\r\n".join(["\ufeffobservation_date,X", *lines])
    )
    df = read_series_csv(spark, f"{tmp_path}/rate.csv", "interest")
    assert collect_columns(df, "obs_date")["reading"] == [None, 7, None]


@pytest.mark.parametrize(
    ("read", "text", "complaint"),
    [
        (
            read_series_csv,
            "observation_date,X\n2020-03-01,1,200.5",
            "expected 2 fields",
        ),
        (read_series_csv, "observation_date,X\n2020-02-30,1", "no valid date"),
        (read_series_csv, "observation_date,X\n,1", "no valid date"),
        (
            read_sheet_csv,
            "RegionID,2020-01-04,2020-01-11\n1,1,200.5,300",
            "expected 3 fields",
        ),
        (read_sheet_csv, "RegionID,2020-01-04\nx,1", "no valid region id"),
        (read_sheet_csv, "", "empty"),
    ],
)
def test_malformed_line_raises_source_error(spark, tmp_path, read, text, complaint):
    (tmp_path / "source.csv").write_text(text)
    with pytest.raises(SourceError, match=complaint):
        read(spark, f"{tmp_path}/source.csv", "rent")


def test_sheet_csv_region_filter_requires_exact_name_match(spark, tmp_path):
    header = "RegionID,RegionName,2020-02-29,2020-01-31"
    lines = [header, "1,Here ,1,2", '2,"Here",,4', "3,here,5,6"]
    (tmp_path / "rent.csv").write_text("\n".join(lines))
    df = read_sheet_csv(spark, f"{tmp_path}/rent.csv", "rent").named("Here").unpivot()
    assert collect_sorted_tuples(df) == [
        (2, "rent", date(2020, 1, 31), 0, 4.0),
        (2, "rent", date(2020, 2, 29), 1, None),
    ]


@pytest.mark.parametrize(
    ("read", "header", "complaint"),
    [
        (read_sheet_csv, "RegionID,RegionName,Jan 2020", "neither metadata nor a date"),
        (read_sheet_csv, "RegionID,RegionName,2020-02-30", "no real date"),
        (read_sheet_csv, "RegionID,2020-01-31,2020-01-31", "is repeated"),
        (read_series_csv, "observation_date,A,B", "one value column"),
    ],
)
def test_malformed_header_raises_source_error(spark, tmp_path, read, header, complaint):
    (tmp_path / "source.csv").write_text(header + "\n")
    with pytest.raises(SourceError, match=complaint):
        read(spark, f"{tmp_path}/source.csv", "rent")


def test_missing_source_file_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match=r"missing file: .*weekly\.csv"):
        read_csv_sources(spark, str(tmp_path), {"price": "weekly.csv"})
