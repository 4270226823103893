"""Streaming ingestion of downloaded long-format CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators.standing import get_latest_per_key
from hearthcast.sources import schemas, storage
from hearthcast.sources.downloads import SeriesCsvFiles
from hearthcast.sources.tables import read_downloads
from hearthcast.streaming.job import StreamJob, job_folder

_READING_KEY = ("series_code", "obs_date")
_DOWNLOAD_ORDER = ("fetched_at", "file_id", "line_no")
_READINGS_SCHEMA = {
    "series_code": "string",
    "obs_date": "date",
    "reading": "double",
    "file_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "line_no": "int",
}
_QUARANTINE_SCHEMA = {
    "file_id": "bigint",
    "line_no": "int",
    "file_name": "string",
    "line": "string",
    "reason": "string",
}


class SeriesFileLoader(StreamJob):
    """Upserts the latest reading per series and date, and quarantines malformed files and lines."""

    layout = schemas.DOWNLOADS_SCHEMA
    event_time = "fetched_at"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.figures = self.table(
            "figures", _READINGS_SCHEMA, _READING_KEY, _DOWNLOAD_ORDER
        )
        self.quarantine = self.table(
            "quarantine", _QUARANTINE_SCHEMA, ("file_id", "line_no")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        csv_files = SeriesCsvFiles(batch_df)
        with storage.cached(csv_files.lines):
            readings_df = csv_files.readings().select(*_READINGS_SCHEMA)
            self.figures.upsert(
                get_latest_per_key(readings_df, _READING_KEY, _DOWNLOAD_ORDER), batch_id
            )
            self.quarantine.upsert(csv_files.rejects(), batch_id)

    def result(self) -> DataFrame:
        return self.figures.read().select(*_READING_KEY, "reading", "file_id")


def stream_series_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream long-format CSV files into a table of the latest reading per series and date."""
    job = SeriesFileLoader(spark, job_folder(spark, output_dir, "stream_series_files"))
    return job.replay(read_downloads(spark, data_dir, "series_files"))
