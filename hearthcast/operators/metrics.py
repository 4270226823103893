"""Evaluate predictions against actual labels.

*Outcomes* are rows with a ``prediction`` and the true label. Every report starts from a single
count aggregation that is partially computed before the shuffle, so skew in the number of rows per
model does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    stack,
    try_divide,
    when,
)

from hearthcast.functions.numeric import predict_direction
from hearthcast.functions.scores import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    TIE_DECIMALS,
    precision_recall_f1,
    confusion_counts,
    format_metrics,
    metric_columns,
    share,
)
from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.settings import LABEL, ROW_KEY

BY_MODEL = ("model_name",)
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
_REPORT_COLUMNS = (
    "report_line",
    "precision_score",
    "recall_score",
    "f1_score",
    "support",
)


def is_correct() -> Column:
    """Return whether the prediction equals the label, or null for an unlabelled row."""
    return col("prediction") == col(LABEL)


def join_forecasts_to_actuals(
    forecasts_df: DataFrame, actuals_df: DataFrame
) -> DataFrame:
    """Join forecasts to actuals on region and date, and add ``prediction`` and ``is_correct``."""
    return (
        forecasts_df.join(with_shuffle_hint(actuals_df), list(ROW_KEY))
        .withColumn("prediction", predict_direction())
        .withColumn("is_correct", is_correct())
    )


def compute_binary_metrics(
    outcomes_df: DataFrame, by: Sequence[str] = BY_MODEL, weight: str | None = None
) -> DataFrame:
    """Compute ``n``, ``n_up``, the four confusion matrix counts and the five metrics per group."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return (
        outcomes_df.groupBy(*by)
        .agg(*confusion_counts(weight))
        .select(
            *by,
            (tp + fp + fn + tn).alias("n"),
            (tp + fn).alias("n_up"),
            *CONFUSION_CELLS,
        )
        .withColumns(metric_columns())
    )


def unpivot_confusion_counts(
    metrics_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Unpivot the :func:`compute_binary_metrics` counts to four rows per group, including zeros."""
    stack_args = [
        value
        for name, classes in CONFUSION_CELLS.items()
        for value in (*map(lit, classes), name)
    ]
    return metrics_df.select(
        *by,
        stack(lit(len(CONFUSION_CELLS)), *stack_args).alias(LABEL, "prediction", "n"),
    )


def build_classification_report(
    metrics_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Report precision, recall and F1 per class, plus accuracy and macro and weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    n_down = tn + fp
    n_up = tp + fn
    n = col("n")
    down_scores = precision_recall_f1(tn, fn, fp)
    up_scores = precision_recall_f1(tp, fp, fn)
    report_rows = {
        "down": [*down_scores, n_down],
        "up": [*up_scores, n_up],
        "accuracy": [*[col("accuracy")] * 3, n],
        "macro_avg": [*((a + b) / 2 for a, b in zip(down_scores, up_scores)), n],
        "weighted_avg": [
            *(share(a * n_down + b * n_up, n) for a, b in zip(down_scores, up_scores)),
            n,
        ],
    }
    stack_args = [
        value for name, scores in report_rows.items() for value in (lit(name), *scores)
    ]
    return metrics_df.select(
        *by, stack(lit(len(report_rows)), *stack_args).alias(*_REPORT_COLUMNS)
    )


def compute_fold_accuracy(
    outcomes_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute accuracy per group and fold, with the fold's start date and whether it beats chance."""
    return (
        outcomes_df.groupBy(*by, "fold", "fold_start")
        .agg(count(LABEL).alias("n"), count_if(is_correct()).alias("n_correct"))
        .withColumn("accuracy", try_divide("n_correct", "n"))
        .withColumn("beats_chance", col("accuracy") > 0.5)
    )


def compute_metrics_by_threshold(
    outcomes_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Run :func:`compute_binary_metrics` per ``cut_percent`` threshold, predicting up at or above it.

    Rows are first counted by the highest threshold they meet, so only those counts, not the input
    rows, are exploded across thresholds.
    """
    p_up = col("p_up")
    thresholds_met = (when(p_up >= percent / 100, percent) for percent in percents)
    counts_df = (
        outcomes_df.groupBy(
            *by, LABEL, greatest(lit(-1), *thresholds_met).alias("reached")
        )
        .count()
        .withColumn("cut_percent", explode(lit(list(percents))))
        .withColumn("prediction", (col("reached") >= col("cut_percent")).cast("int"))
    )
    return compute_binary_metrics(counts_df, [*by, "cut_percent"], weight="count")


def compute_calibration(
    outcomes_df: DataFrame, by: Sequence[str] = BY_MODEL, n_bands: int = 10
) -> DataFrame:
    """Compare predicted probability with the observed positive rate in zero-indexed, equal-width bins."""
    p_up = col("p_up")
    bin_index = least(floor(p_up * n_bands), lit(n_bands - 1)).cast("int")
    return (
        outcomes_df.dropna(subset=[LABEL])
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            count("*").alias("n"),
            F.sum(LABEL).alias("n_up"),
            avg(p_up).alias("mean_p_up"),
            avg(LABEL).alias("up_share"),
            avg((p_up - col(LABEL)) ** 2).alias("brier_score"),
        )
    )


def format_scores(metrics_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Round and format the five metrics from :func:`compute_binary_metrics` for display."""
    return metrics_df.select(*by, *METRIC_NAMES).withColumns(format_metrics())


def flag_best_by_mcc(
    metrics_df: DataFrame, within: Sequence[str], tie_break: str
) -> DataFrame:
    """Add ``is_best`` to flag each group's highest ``mcc``, breaking ties by lowest ``tie_break``."""
    rank_window = Window.partitionBy(*within).orderBy(
        F.round("mcc", TIE_DECIMALS).desc(), tie_break
    )
    return metrics_df.withColumn("is_best", row_number().over(rank_window) == 1)


def rank_features(
    scores_df: DataFrame, by: str, within: Sequence[str] = (), top: int | None = None
) -> DataFrame:
    """Add ``importance_rank`` to per-feature scores, highest first, optionally keeping the ``top`` N."""
    rank_window = Window.partitionBy(*within).orderBy(desc(by), "feature")
    ranked_df = scores_df.withColumn("importance_rank", row_number().over(rank_window))
    return ranked_df if top is None else ranked_df.filter(col("importance_rank") <= top)
