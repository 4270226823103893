"""A backtest that checkpoints each finished fold and can resume after an interruption."""

from __future__ import annotations

import hashlib
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from hearthcast.concurrency import map_concurrently
from hearthcast.models.backtest import Backtest, FittedFold, run_backtest
from hearthcast.models.base import Classifier
from hearthcast.models.history import PanelDataset
from hearthcast.sources import storage

_FOLD_PREFIX = "fold-"
_FOLDS_PER_BATCH = 4


class ResumableBacktest:
    """Writes predictions to a subdirectory of ``folder`` keyed by the input data and settings.

    Changing the rows, predictors, schedule or classifier therefore starts a new backtest instead
    of reusing stale folds.
    """

    def __init__(
        self, history: PanelDataset, classifier: Classifier, folder: str
    ) -> None:
        self.history = history
        self.classifier = classifier
        self.path = f"{folder}/backtest-{_fingerprint(history, classifier)}"

    def finished_folds(self) -> list[int]:
        """Return the numbers of the folds that have been fully written."""
        return storage.list_finished_dir_numbers(
            self.history.spark, self.path, _FOLD_PREFIX
        )

    def run(self, max_folds: int | None = None) -> list[int]:
        """Fit and write the earliest unfinished folds (all by default) and return their numbers.

        A fold left partially written by an earlier run is recomputed.
        """
        finished = self.finished_folds()
        pending_folds = [
            f for f in self.history.folds() if f.n_train and f.number not in finished
        ]
        pending_folds = pending_folds[:max_folds]
        run_no = (
            self.predictions().agg(F.max("run_no")).first()[0] + 1 if finished else 1
        )

        def write_fold(fitted_fold: FittedFold) -> None:
            dir_name = f"{_FOLD_PREFIX}{fitted_fold.fold.number}"
            predictions_df = fitted_fold.predictions().withColumn("run_no", lit(run_no))
            storage.write_table(predictions_df, self.path, dir_name)
            storage.mark_finished(self.history.spark, f"{self.path}/{dir_name}")

        for batch in batched(pending_folds, _FOLDS_PER_BATCH):
            fitted_folds = run_backtest(self.history, self.classifier, batch).fitted
            map_concurrently(self.history.spark, write_fold, fitted_folds)
        return [fold.number for fold in pending_folds]

    def predictions(self) -> DataFrame:
        """Read the finished folds' predictions. ``run_no`` identifies the run that wrote them."""
        empty_df = Backtest(self.history, []).predictions().withColumn("run_no", lit(0))
        paths = [
            f"{self.path}/{_FOLD_PREFIX}{number}" for number in self.finished_folds()
        ]
        return self.history.spark.read.schema(empty_df.schema).parquet(*paths)


def _fingerprint(history: PanelDataset, classifier: Classifier) -> str:
    """Hash the settings and the input rows. The result does not depend on row order."""
    row_hash = xxhash64(*history.rows.columns)
    checksum = history.rows.agg(count("*"), bit_xor(row_hash)).first()
    payload = repr((classifier, history.predictors, history.schedule, tuple(checksum)))
    return hashlib.sha256(payload.encode()).hexdigest()[:16]
