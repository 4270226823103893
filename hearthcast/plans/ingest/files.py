"""Load and validate downloaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.sources import storage
from hearthcast.sources.downloads import (
    CsvFiles,
    SeriesCsvFiles,
    SheetCsvFiles,
    read_download_folder,
)
from hearthcast.sources.tables import read_downloads


def read_series_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load long-format CSV files into one typed table, and quarantine invalid files and lines.

    ``data_dir`` contains either the ``series_files`` table or the raw files.
    """
    files = SeriesCsvFiles(_read_download_source(spark, data_dir, "series_files"))
    return _parse_and_store(
        files, ["file_id", "line_no", "series_code", "obs_date", "reading"], output_dir
    )


def read_sheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load wide-format CSV files into one long table, and quarantine invalid files and lines.

    Date columns can differ between files. ``data_dir`` contains either the ``sheet_files`` table
    or the raw files.
    """
    files = SheetCsvFiles(_read_download_source(spark, data_dir, "sheet_files"))
    return _parse_and_store(
        files, ["file_id", "line_no", "obs_date", *files.labels, "reading"], output_dir
    )


def validate_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each downloaded file is usable and what a load would reject from it."""
    series_files = SeriesCsvFiles(read_downloads(spark, data_dir, "series_files"))
    sheet_files = SheetCsvFiles(read_downloads(spark, data_dir, "sheet_files"))
    report = series_files.verdicts().unionByName(sheet_files.verdicts())
    return storage.write_table(report, output_dir, "load_report")


def _read_download_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if storage.exists(spark, f"{data_dir}/{table}.parquet"):
        return read_downloads(spark, data_dir, table)
    return read_download_folder(spark, data_dir)


def _parse_and_store(
    files: CsvFiles, columns: list[str], output_dir: str | None
) -> DataFrame:
    """Parse the files once, and write both the valid readings and the quarantined records."""
    spark = files.lines.sparkSession
    table_name = f"{files.layout}_readings"
    target_dir = storage.resolve_output_dir(spark, output_dir, table_name)
    with storage.cached(files.lines):
        storage.write_table(files.rejects(), target_dir, f"{files.layout}_quarantine")
        return storage.write_table(
            files.readings().select(*columns), target_dir, table_name
        )
