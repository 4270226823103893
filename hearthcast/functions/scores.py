"""Binary classification metrics, all derived from the confusion matrix.

A price increase (class 1) is the positive class. A metric with a zero denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    sqrt,
    try_divide,
    when,
)

from hearthcast.functions.columns import ColumnOrName, as_column
from hearthcast.settings import LABEL

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRIC_NAMES = ("accuracy", "f1_up", "mcc", "precision_up", "recall_up")

# Scores that match to this many decimal places are treated as tied when selecting the best.
TIE_DECIMALS = 9


def confusion_counts(weight: ColumnOrName | None = None) -> list[Column]:
    """Build the confusion matrix aggregates for ``prediction``, ignoring unlabelled rows."""
    row_weight = lit(1) if weight is None else as_column(weight)
    label = col(LABEL)
    prediction = col("prediction")
    return [
        F.sum(
            when((label == actual) & (prediction == predicted), row_weight).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> tuple[Column, ...]:
    """Compute precision, recall and F1 for one class."""
    return (
        share(tp, tp + fp),
        share(tp, tp + fn),
        share(2 * tp, 2 * tp + fp + fn),
    )


def metric_columns() -> dict[str, Column]:
    """Compute the five main metrics from the ``tp``, ``fp``, ``fn`` and ``tn`` columns."""
    # Cast to double: with integers, the MCC denominator would overflow at about 110,000 rows.
    tp, fp, fn, tn = (col(name).cast("double") for name in CONFUSION_CELLS)
    precision, recall, f1 = precision_recall_f1(tp, fp, fn)
    return {
        "accuracy": share(tp + tn, tp + fp + fn + tn),
        "f1_up": f1,
        "mcc": share(
            tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
        "precision_up": precision,
        "recall_up": recall,
    }


def format_metrics() -> dict[str, Column]:
    """Format the metrics for display: accuracy like ``77.62%``, the others like ``0.713``."""
    formatted = {name: format_string("%.3f", name) for name in METRIC_NAMES}
    return formatted | {"accuracy": format_string("%.2f%%", col("accuracy") * 100)}
