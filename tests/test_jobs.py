"""End-to-end job tests, from source data to stored reports."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from hearthcast.__main__ import main
from hearthcast.sources.schemas import REGION_HEADER_TO_COLUMN, SourceError
from hearthcast.sources.tables import SHEET_TABLES
from tests.support import mcc

EVALUATION_REPORTS = (
    "classification_report",
    "confusion_matrix",
    "fold_accuracy",
    "prediction_outcomes",
    "signal_returns",
    "tradable_returns",
)


def write_source_files(data_dir, output_dir):
    column_to_header = {
        column: csv_header for csv_header, column in REGION_HEADER_TO_COLUMN.items()
    }
    for measure, table in SHEET_TABLES.items():
        wide_pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
        wide_pdf = wide_pdf.rename(
            columns=lambda name: column_to_header.get(name, name[2:].replace("_", "-"))
        )
        wide_pdf.to_csv(output_dir / f"{measure}.csv", index=False)
    for series, series_pdf in pd.read_parquet(
        f"{data_dir}/macro_series.parquet"
    ).groupby("series"):
        header = ["observation_date", series.upper()]
        series_pdf[["obs_date", "reading"]].to_csv(
            output_dir / f"{series}.csv", header=header, index=False
        )


def test_cli_reports_missing_source_file(spark, tmp_path):
    with pytest.raises(SystemExit, match=r"missing file: .*weekly\.csv"):
        main(["national", str(tmp_path), str(tmp_path), "--file", "price=weekly.csv"])
