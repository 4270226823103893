"""Forecast the size of the quarterly real price return, rather than only its direction."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, signum

from hearthcast.concurrency import map_concurrently, run_concurrently
from hearthcast.functions.numeric import relative_change
from hearthcast.models.base import TrainingSet
from hearthcast.models.history import Fold, PanelDataset
from hearthcast.models.mllib import MLlibModel, arranged, feature_vector
from hearthcast.operators.features import filter_priced_rows
from hearthcast.operators.joins import union_all
from hearthcast.operators.medians import compute_group_medians
from hearthcast.plans.inputs import LEAK_FREE_SCHEDULE, build_point_in_time_features
from hearthcast.settings import LABEL, MODEL_SEED, PREDICTORS, BacktestSchedule
from hearthcast.sources import storage
from hearthcast.sources.schemas import to_ddl, create_small_df
from hearthcast.sources.tables import read_sources

RETURN_COLUMN = "quarter_return"
_RETURN_FORECAST_SCHEMA = {
    "region_id": "bigint",
    "obs_date": "date",
    "fold": "int",
    "n_train": "bigint",
    **dict.fromkeys(
        ("adj_price", RETURN_COLUMN, "predicted_return", "predicted_price"), "double"
    ),
}


@dataclass(frozen=True)
class ReturnForestRegressor:
    """A random forest regressor trained on returns clipped to ``[-max_return, max_return]``.

    Without clipping, one price that is ten times too large would outweigh hundreds of valid ones.
    """

    n_trees: int = 40
    max_depth: int = 7
    min_leaf: int = 20
    max_return: float = 0.15
    seed: int = MODEL_SEED

    def fit(self, training_set: TrainingSet) -> MLlibModel:
        """Fit the regressor on the clipped returns of all training rows."""
        estimator = RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            seed=self.seed,
        )
        clipped_return = signum(RETURN_COLUMN) * least(
            F.abs(RETURN_COLUMN), lit(self.max_return)
        )
        train_df = arranged(training_set).select(
            feature_vector(training_set.predictors), clipped_return.alias("label")
        )
        return MLlibModel(
            estimator.fit(train_df),
            training_set.predictors,
            training_set.rows.sparkSession,
        )


def return_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ReturnForestRegressor = ReturnForestRegressor(),
    schedule: BacktestSchedule = LEAK_FREE_SCHEDULE,
) -> DataFrame:
    """Backtest a forecast of each region's real return over the next quarter, without leakage.

    Also writes the hyperparameters, each fold's median absolute error for the model and for a
    no-change baseline, and the last fold's model and test rows.
    """
    features_df = filter_priced_rows(
        build_point_in_time_features(read_sources(spark, data_dir))
    )
    labelled_df = features_df.withColumn(
        RETURN_COLUMN, relative_change("next_quarter", "adj_price")
    )
    labelled_df = labelled_df.withColumn(LABEL, col(RETURN_COLUMN) > 0)
    dataset = PanelDataset.staged(
        labelled_df, (*PREDICTORS, RETURN_COLUMN), schedule
    ).using(PREDICTORS)
    dataset = dataset.since_first_complete()
    folds = [fold for fold in dataset.folds() if fold.n_train]
    if not folds:
        return create_small_df(spark, [], to_ddl(_RETURN_FORECAST_SCHEMA))
    models, imputed_test_df = run_concurrently(
        spark,
        lambda: map_concurrently(spark, forest.fit, map(dataset.training_set, folds)),
        lambda: dataset.filled_test_rows(folds),
    )

    def predict_fold(fold: Fold, model: MLlibModel) -> DataFrame:
        predictions_df = model.transform(
            imputed_test_df.filter(fold.is_tested()), "predicted_return"
        )
        return predictions_df.withColumn("n_train", lit(fold.n_train).cast("bigint"))

    predicted_price = col("adj_price") * (1 + col("predicted_return"))
    forecasts_df = union_all(map(predict_fold, folds, models)).withColumn(
        "predicted_price", predicted_price
    )
    output_path = storage.resolve_output_dir(spark, output_dir, "return_forecast_job")
    saved_df = storage.write_table(
        forecasts_df.select(*_RETURN_FORECAST_SCHEMA), output_path, "return_forecasts"
    )
    params_df = create_small_df(
        spark, asdict(forest).items(), "setting string, value double"
    )
    reports = {
        "return_errors": _compute_median_errors(saved_df, folds[-1].number + 1),
        "return_settings": params_df,
        "return_test_rows": imputed_test_df.filter(folds[-1].is_tested()),
    }
    storage.write_tables(spark, reports, output_path)
    models[-1].save(spark, f"{output_path}/return_model")
    return saved_df


def _compute_median_errors(forecasts_df: DataFrame, n_folds: int) -> DataFrame:
    abs_errors = {
        "model": F.abs(col("predicted_return") - col(RETURN_COLUMN)),
        "no_change": F.abs(RETURN_COLUMN),
    }
    errors_df = forecasts_df.withColumns(abs_errors).withColumnRenamed(
        "fold", "group_no"
    )
    medians_by_fold = enumerate(
        compute_group_medians(errors_df, n_folds, list(abs_errors))
    )
    return create_small_df(
        forecasts_df.sparkSession,
        ((fold, *medians.values()) for fold, medians in medians_by_fold if medians),
        "fold int, median_error double, no_change_error double",
    )
