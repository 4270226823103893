"""Incrementally compute model metrics from a stream of forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, stack, struct

from hearthcast.functions.scores import CONFUSION_CELLS
from hearthcast.operators.joins import semi_join, with_shuffle_hint
from hearthcast.operators.metrics import (
    compute_binary_metrics,
    unpivot_confusion_counts,
    join_forecasts_to_actuals,
)
from hearthcast.operators.standing import FORECAST_ORDER, get_latest_forecasts
from hearthcast.plans.inputs import read_actuals
from hearthcast.settings import FORECAST_KEY, LABEL
from hearthcast.sources import schemas, storage
from hearthcast.sources.tables import read_forecast_log
from hearthcast.streaming.job import StreamJob, job_folder

_SCOREBOARD_KEY = ("model_name", "fold")
_SCOREBOARD_SCHEMA = {
    "model_name": "string",
    "fold": "int",
    **dict.fromkeys(CONFUSION_CELLS, "bigint"),
    "accuracy": "double",
    "mcc": "double",
}
_DATE_FIRST_KEY = ("obs_date", "model_name", "region_id")
_SCORED_FORECASTS_SCHEMA = {
    **{
        name: schemas.FORECASTS_SCHEMA[name]
        for name in (*FORECAST_KEY, *FORECAST_ORDER)
    },
    **dict.fromkeys(("fold", LABEL, "prediction"), "int"),
}


class Scoreboard(StreamJob):
    """Maintains confusion counts and metrics per model and fold, against static actuals.

    Counts are updated from each batch's deltas and never recomputed in full: the latest forecast
    for a key is added, and the one it supersedes is retracted.
    """

    layout = schemas.FORECASTS_SCHEMA
    event_time = "issued_at"

    def __init__(
        self, spark: SparkSession, job_dir: str, actuals_df: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        self.truth = actuals_df
        self.calls = self.table(
            "calls",
            _SCORED_FORECASTS_SCHEMA,
            _DATE_FIRST_KEY,
            FORECAST_ORDER,
            "obs_date",
        )
        self.board = self.table("board", _SCOREBOARD_SCHEMA, _SCOREBOARD_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        actuals_df = semi_join(self.truth, batch_df.select("obs_date").distinct())
        self.calls.upsert(
            join_forecasts_to_actuals(get_latest_forecasts(batch_df), actuals_df),
            batch_id,
        )
        previous_counts_df = unpivot_confusion_counts(
            self.board.read(before=batch_id), _SCOREBOARD_KEY
        )
        counts_df = previous_counts_df.unionByName(self._moves(batch_id))
        self.board.upsert(
            compute_binary_metrics(counts_df, _SCOREBOARD_KEY, weight="n"), batch_id
        )

    def result(self) -> DataFrame:
        return self.board.read()

    def _moves(self, batch_id: int) -> DataFrame:
        """Return the batch's deltas: ``n`` is 1 per new latest forecast and -1 per superseded one."""
        new_df = self.calls.read_batch(batch_id)
        version = struct(*FORECAST_ORDER)
        dates_df = new_df.select("obs_date").distinct()
        years = self.calls.touched(batch_id)
        stored_df = self.calls.read(before=batch_id, matching=dates_df, years=years)
        old_df = stored_df.select(
            *FORECAST_KEY, version.alias("old_order"), expr("prediction AS old_call")
        )
        is_latest = col("old_order").isNull() | (version > col("old_order"))
        deltas = stack(lit(2), "prediction", lit(1), "old_call", lit(-1))
        return (
            new_df.join(with_shuffle_hint(old_df), list(FORECAST_KEY), "left")
            .filter(is_latest)
            .select(*_SCOREBOARD_KEY, LABEL, deltas.alias("prediction", "n"))
        )


def stream_scoreboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update confusion counts and metrics per model and fold as forecasts arrive or are reissued."""
    actuals_df = storage.stage_to_disk(
        read_actuals(spark, data_dir).sortWithinPartitions("obs_date"), "truth"
    )
    job = Scoreboard(
        spark, job_folder(spark, output_dir, "stream_scoreboard"), actuals_df
    )
    return job.replay(read_forecast_log(spark, data_dir))
