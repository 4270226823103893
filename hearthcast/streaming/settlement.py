"""Settle logged forecasts against actual prices as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, date_sub, explode, lit, when

from hearthcast.concurrency import run_concurrently
from hearthcast.functions.numeric import predict_direction, direction_label
from hearthcast.operators.features import with_real_prices
from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.operators.macro import DailyMacro
from hearthcast.operators.metrics import is_correct
from hearthcast.operators.standing import (
    FORECAST_ORDER,
    get_latest_forecasts,
    get_latest_releases,
)
from hearthcast.settings import FORECAST_KEY, HORIZON_WEEKS, LABEL, ROW_KEY
from hearthcast.sources import schemas
from hearthcast.sources.feeds import reading_store, staged_macro
from hearthcast.sources.tables import read_forecast_log, read_macro, read_releases
from hearthcast.streaming.job import StreamJob, job_folder, watch

_HORIZON_DAYS = 7 * HORIZON_WEEKS
_SETTLEMENT_SCHEMA = {
    **{name: schemas.FORECASTS_SCHEMA[name] for name in (*FORECAST_KEY, "forecast_id")},
    "prediction": "int",
    "target_date": "date",
    "adj_price": "double",
    "next_quarter": "double",
    LABEL: "int",
    "status": "string",
}


class ForecastSettlement(StreamJob):
    """Maintains the status of each latest forecast, recomputing it when it or a price changes.

    The input directory has ``calls`` and ``releases`` subdirectories. Both feed one query, so a
    batch may contain rows from either or both, and their arrival order does not affect the result.
    """

    def __init__(self, spark: SparkSession, job_dir: str, macro: DailyMacro) -> None:
        super().__init__(spark, job_dir)
        self.macro = macro
        self.prices = reading_store(spark, job_dir)
        self.calls = self.table(
            "calls", schemas.FORECASTS_SCHEMA, FORECAST_KEY, FORECAST_ORDER, "obs_date"
        )
        self.settled = self.table(
            "settled", _SETTLEMENT_SCHEMA, FORECAST_KEY, dated_by="obs_date"
        )

    def source(self, input_dir: str, max_files: int | None) -> DataFrame:
        forecasts_df = watch(
            self.spark, f"{input_dir}/calls", schemas.FORECASTS_SCHEMA, max_files
        )
        releases_df = watch(
            self.spark, f"{input_dir}/releases", schemas.RELEASES_SCHEMA, max_files
        )
        return forecasts_df.unionByName(releases_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prices_df = get_latest_releases(batch_df.filter(col("measure") == "price"))
        run_concurrently(
            self.spark,
            lambda: self.calls.upsert(get_latest_forecasts(batch_df), batch_id),
            lambda: self.prices.upsert(prices_df, batch_id),
        )
        years = {
            year - offset for year in self.prices.touched(batch_id) for offset in (0, 1)
        }
        years.update(self.calls.touched(batch_id))

        forecasts_df = self.calls.read(years=years, dealt_by=ROW_KEY, with_batch=True)
        # Partition prices by region so they are paired within a task before the next shuffle.
        years |= {year + 1 for year in years}
        readings_df = self.prices.read(
            years=years, dealt_by=["region_id"], with_batch=True
        )
        self.settled.upsert(self._settle(forecasts_df, readings_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.settled.read()

    def _settle(
        self, forecasts_df: DataFrame, readings_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute each forecast's status if this batch updated it or its start or target price."""
        is_current_batch = col("batch_no") == batch_id
        nominal_prices_df = readings_df.select(
            *ROW_KEY, "batch_no", col("reading").alias("price")
        )
        # A price affects forecasts for its own week and those made one horizon earlier.
        days_back = col("days_back")
        real_price = col("adj_price")
        price_pairs_df = (
            with_real_prices(self.macro.attach(nominal_prices_df))
            .withColumn("days_back", explode(lit([0, _HORIZON_DAYS])))
            .withColumn("obs_date", date_sub("obs_date", days_back))
            .groupBy(*ROW_KEY)
            .agg(
                F.max(when(days_back == 0, real_price)).alias("adj_price"),
                F.max(when(days_back > 0, real_price)).alias("next_quarter"),
                bool_or(is_current_batch).alias("is_repriced"),
            )
        )
        status = (
            when(is_correct(), "correct").when(~is_correct(), "wrong").otherwise("open")
        )
        return (
            forecasts_df.join(with_shuffle_hint(price_pairs_df), list(ROW_KEY), "left")
            .filter(is_current_batch | col("is_repriced"))
            .withColumn("target_date", date_add("obs_date", _HORIZON_DAYS))
            .withColumns(
                {
                    "prediction": predict_direction(),
                    LABEL: direction_label("adj_price", "next_quarter"),
                }
            )
            .withColumn("status", status)
        )


def stream_call_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark each forecast correct, wrong or open as forecasts and prices arrive or are revised."""
    job_dir = job_folder(spark, output_dir, "stream_call_settlement")
    job = ForecastSettlement(spark, job_dir, staged_macro(read_macro(spark, data_dir)))
    releases_df = read_releases(spark, data_dir).select(*schemas.RELEASES_SCHEMA)
    return job.replay_feeds(
        {
            "calls": (read_forecast_log(spark, data_dir), "issued_at"),
            "releases": (releases_df, "published_at"),
        }
    )
