"""Backtesting and hyperparameter tuning with separate random forests for each region.

Spark groups the rows by region and each task fits the forests for its regions. A region has one row
per date, so group size is bounded by the date range and the work scales with the number of regions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, min_by, struct

from hearthcast.functions.numeric import predict_direction
from hearthcast.functions.scores import CONFUSION_CELLS, metric_columns
from hearthcast.models.forest import RandomForest, deduplicate_forest_fits
from hearthcast.models.growth import Binned, Limits, grow_forest
from hearthcast.models.small_forests import ForestParams, SmallForestTrainer
from hearthcast.models.trees import TreeArrays
from hearthcast.operators.folds import is_trainable, slice_rows
from hearthcast.settings import LABEL, PREDICTORS, ROW_KEY, BacktestSchedule

_BACKTEST_SCHEMA = f"region_id bigint, obs_date date, fold int, {LABEL} int, n_train bigint, p_up double"
_TRIAL_SCHEMA = (
    "region_id bigint, n_rows bigint, n_valid bigint, candidate_no int, "
    + ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
)


def _build_forest_params(forest: RandomForest, n_predictors: int) -> ForestParams:
    """Build the parameters for fitting a forest on all of one region's training rows."""
    max_features = forest.n_tried(n_predictors)
    limits = Limits(forest.max_depth, max_features, forest.min_leaf, forest.min_split)
    return ForestParams(forest.n_trees, limits, forest.seed)


def backtest_by_region(
    rows: DataFrame,
    forest: RandomForest,
    predictors: Sequence[str] = PREDICTORS,
    schedule: BacktestSchedule = BacktestSchedule(),
) -> DataFrame:
    """Run a walk-forward backtest within each region, fitting a new forest per region and fold."""
    forest_params = _build_forest_params(forest, len(predictors))

    def backtest_region(region_pdf: pd.DataFrame) -> pd.DataFrame:
        region_pdf = region_pdf.sort_values("obs_date")
        x = region_pdf[list(predictors)].to_numpy(float)
        y = region_pdf[LABEL].to_numpy(float)
        trainable_idx = np.flatnonzero(~np.isnan(x).any(axis=1) & ~np.isnan(y))
        predictions = []
        for fold, test_start in enumerate(
            range(schedule.start, len(region_pdf), schedule.step)
        ):
            train_idx = trainable_idx[trainable_idx < test_start - schedule.gap]
            test_idx = slice(test_start, test_start + schedule.step)
            if len(train_idx):
                trees = TreeArrays.of(
                    grow_forest(Binned.of(x[train_idx], y[train_idx]), *forest_params)
                )
                x_imputed = np.where(
                    np.isnan(x[test_idx]), np.median(x[train_idx], axis=0), x[test_idx]
                )
                p_up = trees.leaf_values(x_imputed).mean(axis=0)
                test_pdf = region_pdf.iloc[test_idx][[*ROW_KEY, LABEL]]
                predictions.append(
                    test_pdf.assign(fold=fold, n_train=len(train_idx), p_up=p_up)
                )
        return pd.concat(predictions) if predictions else pd.DataFrame()

    by_region = rows.select(*ROW_KEY, LABEL, *predictors).groupBy("region_id")
    return by_region.applyInPandas(backtest_region, _BACKTEST_SCHEMA).withColumn(
        "prediction", predict_direction()
    )


def tune_by_region(
    rows: DataFrame,
    candidates: Sequence[RandomForest],
    predictors: Sequence[str] = PREDICTORS,
    schedule: BacktestSchedule = BacktestSchedule(),
) -> DataFrame:
    """Select each region's best candidate by time-series CV on its initial training window."""
    unique_forests, forest_indices = deduplicate_forest_fits(
        candidates, len(predictors)
    )
    trainer = SmallForestTrainer(
        [_build_forest_params(forest, len(predictors)) for forest in unique_forests]
    )
    pruning_specs = [
        (trainer.span(i), candidate.min_split)
        for candidate, i in zip(candidates, forest_indices)
    ]
    n_splits = schedule.n_splits
    gap = schedule.gap

    def evaluate_split(
        train: Binned, x: np.ndarray, y: np.ndarray
    ) -> dict[str, np.ndarray]:
        leaf_values = trainer.grow(train).pruned_values(
            x, {min_split for _, min_split in pruning_specs}
        )
        p_up = [
            leaf_values[min_split][tree_slice].mean(axis=0)
            for tree_slice, min_split in pruning_specs
        ]
        predictions = np.array(p_up) > 0.5
        counts = {
            cell: ((y == actual) & (predictions == predicted)).sum(axis=1)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        }
        return {"candidate_no": np.arange(len(pruning_specs))} | counts

    def cross_validate_region(key: tuple, region_pdf: pd.DataFrame) -> pd.DataFrame:
        region_pdf = region_pdf.sort_values("obs_date")
        x = region_pdf[list(predictors)].to_numpy(float)
        y = region_pdf[LABEL].to_numpy()
        n_rows = len(region_pdf)
        n_valid = len(region_pdf) // (n_splits + 1)
        if n_valid == 0 or n_rows - n_splits * n_valid <= gap:
            return pd.DataFrame()
        trials = []
        for valid_start in range(n_rows - n_splits * n_valid, n_rows, n_valid):
            train_idx = slice(valid_start - gap)
            valid_idx = slice(valid_start, valid_start + n_valid)
            trials.append(
                evaluate_split(
                    Binned.of(x[train_idx], y[train_idx]), x[valid_idx], y[valid_idx]
                )
            )
        counts = {
            name: np.concatenate([trial[name] for trial in trials])
            for name in trials[0]
        }
        return pd.DataFrame(
            counts | {"region_id": key[0], "n_rows": n_rows, "n_valid": n_valid}
        )

    train_df = slice_rows(
        rows.select(*ROW_KEY, LABEL, *predictors), stop=schedule.start - gap
    )
    by_region = train_df.where(is_trainable(predictors)).groupBy("region_id")
    trials_df = by_region.applyInPandas(cross_validate_region, _TRIAL_SCHEMA)
    group_cols = ["region_id", "n_rows", "n_valid"]
    best_candidate = min_by("candidate_no", struct(-col("mean_mcc"), "candidate_no"))
    return (
        trials_df.groupBy(*group_cols, "candidate_no")
        .agg(avg(metric_columns()["mcc"]).alias("mean_mcc"))
        .groupBy(*group_cols)
        .agg(best_candidate.alias("candidate_no"), F.max("mean_mcc").alias("mean_mcc"))
    )
