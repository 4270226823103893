"""Unpivot wide sheets into long-format time series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hearthcast.operators.joins import union_all
from hearthcast.operators.spikes import flag_spikes
from hearthcast.operators.timejoins import join_same_month
from hearthcast.settings import NATIONAL_REGION_NAME, OBSERVATION_KEY
from hearthcast.sources import storage
from hearthcast.sources.sheets import Sheet
from hearthcast.sources.tables import read_sheets


def sheets_to_readings(sheets: Iterable[Sheet]) -> DataFrame:
    """Unpivot and union the sheets into one reading per cell."""
    return union_all(sheet.unpivot() for sheet in sheets).drop("pos")


def unpivot_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four sheets as one long table, partitioned by measure for partition pruning."""
    readings = sheets_to_readings(read_sheets(spark, data_dir).values())
    return storage.write_table(
        readings, output_dir, "readings", partition_by=["measure"]
    )


def screen_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_neighbours: int = 3,
    factor: float = 3.0,
) -> DataFrame:
    """Quarantine price, home value and rent readings that are far from their rolling median.

    Returns the quarantined rows. Also writes a long table of these measures with spikes set to null.
    """
    sheets = read_sheets(spark, data_dir, ["price", "home_value", "rent"]).values()
    is_spike = col("reason").isNotNull()
    reading = when(~is_spike, col("reading")).alias("reading")
    with storage.cached(
        flag_spikes(sheets_to_readings(sheets), n_neighbours, factor)
    ) as flagged:
        tables = {
            "spike_quarantine": flagged.filter(is_spike),
            "screened_readings": flagged.select(*OBSERVATION_KEY, reading),
        }
        target_dir = storage.resolve_output_dir(spark, output_dir, "screen_spikes")
        return storage.write_tables(spark, tables, target_dir)["spike_quarantine"]


def national_series(
    spark: SparkSession, data_dir: str, region_name: str = NATIONAL_REGION_NAME
) -> DataFrame:
    """Return the four series for an exact ``region_name`` match, with rows numbered by date."""
    sheets = read_sheets(spark, data_dir).values()
    return union_all(sheet.named(region_name).unpivot() for sheet in sheets)


def first_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the largest market's weekly prices to its monthly home values.

    The market is selected by rank, not by name. Weeks whose month is missing from the home value
    sheet are dropped.
    """

    def unpivot_top_region(sheet: Sheet, id_column: str) -> DataFrame:
        return sheet.unpivot_leading().select(
            "obs_date",
            col("region_id").alias(id_column),
            col("reading").alias(sheet.measure),
        )

    sheets = read_sheets(spark, data_dir, ["price", "home_value"])
    weekly_prices = unpivot_top_region(sheets["price"], "price_region_id")
    monthly_values = unpivot_top_region(sheets["home_value"], "value_region_id")
    joined = join_same_month(
        weekly_prices, monthly_values, "value_date", keys=[], how="inner"
    )
    return joined.select(
        "obs_date", "price_region_id", "value_region_id", "price", "home_value"
    )
