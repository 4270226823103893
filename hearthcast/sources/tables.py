"""Readers for the Parquet tables in a data directory. Each validates its table's schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthcast.concurrency import map_concurrently, run_concurrently
from hearthcast.functions.dates import to_utc_timestamp_ntz
from hearthcast.settings import MEASURES
from hearthcast.sources import schemas, storage
from hearthcast.sources.sheets import Sheet

SHEET_TABLES = {
    "price": "price_sheet",
    "home_value": "value_sheet",
    "rent": "rent_sheet",
    "inventory": "inventory_sheet",
}


@dataclass(frozen=True)
class Sources:
    """Forecast inputs: regional sheets by measure, and national macro series in long format."""

    sheets: Mapping[str, Sheet]
    macro: DataFrame

    @property
    def price(self) -> Sheet:
        """The price sheet, which defines the set of regions."""
        return self.sheets["price"]

    def prices_only(self) -> Sources:
        """Return only the inputs needed to compute real prices, labels and folds."""
        return Sources({"price": self.price}, self.macro)

    def named(self, region_name: str) -> Sources:
        """Filter every sheet to the regions whose name exactly matches ``region_name``."""
        sheets = {
            measure: sheet.named(region_name) for measure, sheet in self.sheets.items()
        }
        return Sources(sheets, self.macro)

    def until(self, end_date: date) -> Sources:
        """Restrict all sources to dates on or before ``end_date``."""
        sheets = {
            measure: sheet.until(end_date) for measure, sheet in self.sheets.items()
        }
        return Sources(sheets, self.macro.filter(col("obs_date") <= end_date))


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: schemas.SchemaSpec
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` and validate it against ``schema``.

    Extra columns are allowed. Timezone-aware timestamps are converted to ``timestamp_ntz`` in UTC.
    """
    path = f"{data_dir}/{table_name}.parquet"
    if not storage.exists(spark, path):
        raise schemas.SourceError(f"missing table: {path}")
    df = spark.read.parquet(path)
    tz_aware_cols = [column for column, dtype in df.dtypes if dtype == "timestamp"]
    df = (
        df.withColumns(
            {column: to_utc_timestamp_ntz(column) for column in tz_aware_cols}
        )
        if tz_aware_cols
        else df
    )
    schemas.validate_schema(table_name, dict(df.dtypes), schema)
    return df


def read_sheets(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> dict[str, Sheet]:
    """Read the wide-format sheet for each of the given measures."""

    def read_sheet(measure: str) -> Sheet:
        return Sheet.of(measure, read_table(spark, data_dir, SHEET_TABLES[measure], {}))

    return dict(zip(measures, map_concurrently(spark, read_sheet, measures)))


def read_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the national macro series in long format."""
    return read_table(spark, data_dir, "macro_series", schemas.MACRO_SCHEMA)


def read_sources(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> Sources:
    """Read the sheets for the given measures, along with the national macro series."""
    sheets, macro_df = run_concurrently(
        spark,
        lambda: read_sheets(spark, data_dir, measures),
        lambda: read_macro(spark, data_dir),
    )
    return Sources(sheets, macro_df)


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's feed of individual readings, including revisions and redeliveries."""
    return read_table(spark, data_dir, "region_releases", schemas.RELEASES_SCHEMA)


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of issued forecasts."""
    return read_table(spark, data_dir, "forecast_log", schemas.FORECASTS_SCHEMA)


def read_downloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of downloaded CSV files, with one file per row."""
    return read_table(spark, data_dir, table_name, schemas.DOWNLOADS_SCHEMA)
