"""Generate the latest forecast for each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from hearthcast.models.forecaster import DEFAULT_ENSEMBLE, Forecaster, ModelStore
from hearthcast.models.history import PanelDataset
from hearthcast.models.voting import SoftVote
from hearthcast.operators.features import filter_priced_rows
from hearthcast.operators.standing import prefilter_latest_candidates
from hearthcast.plans.inputs import build_point_in_time_features
from hearthcast.settings import HORIZON_WEEKS
from hearthcast.sources import storage
from hearthcast.sources.schemas import to_ddl, create_small_df
from hearthcast.sources.tables import read_sources


def read_point_in_time_history(spark: SparkSession, data_dir: str) -> PanelDataset:
    """Return all priced weeks with point-in-time predictors, labelled where the outcome is known."""
    return PanelDataset.staged(
        filter_priced_rows(build_point_in_time_features(read_sources(spark, data_dir)))
    )


def fit_and_save_model(
    dataset: PanelDataset,
    model_store: ModelStore,
    ensemble: SoftVote = DEFAULT_ENSEMBLE,
) -> Forecaster | None:
    """Fit on the full dataset, save the model, and return the copy reloaded from the store."""
    forecaster = Forecaster.fit(dataset, ensemble)
    return model_store.load(model_store.save(forecaster)) if forecaster else None


def latest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ensemble: SoftVote = DEFAULT_ENSEMBLE,
) -> DataFrame:
    """Fit the ensemble on all history, save it, and predict each region's next-quarter direction."""
    output_schema = {
        "region_id": "bigint",
        "obs_date": "date",
        "target_date": "date",
        "adj_price": "double",
        "n_missing": "int",
        **{f"p_{name}": "double" for name in ensemble.members},
        "p_up": "double",
        "prediction": "int",
    }
    output_path = storage.resolve_output_dir(spark, output_dir, "latest_forecast")
    dataset = read_point_in_time_history(spark, data_dir)
    forecaster = fit_and_save_model(
        dataset, ModelStore(spark, f"{output_path}/models"), ensemble
    )
    if forecaster is None:
        forecasts_df = create_small_df(spark, [], to_ddl(output_schema))
    else:
        target_date = date_add("obs_date", 7 * HORIZON_WEEKS)
        latest_candidates_df = prefilter_latest_candidates(dataset.rows, "region_id")
        forecasts_df = forecaster.forecast_latest(latest_candidates_df).withColumn(
            "target_date", target_date
        )
    return storage.write_table(
        forecasts_df.select(*output_schema), output_path, "latest_forecast"
    )
