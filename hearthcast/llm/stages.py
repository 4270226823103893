"""Run the stages of a corpus job with checkpoints, so that an interrupted run can be resumed.

Each stage attempt writes to its own directory, ``<name>-<attempt>``, which is valid only once it
is marked finished. Output is therefore never overwritten, and partial results are never read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthcast.llm.tables import read_documents
from hearthcast.sources import storage

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_DOCUMENTS_FILE = "documents.parquet"
_MANIFEST_FILE = "stage.json"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, writing each result under ``output_dir``.

    Each ``documents.parquet`` has a ``stage.json`` manifest with its input path and row count. A
    stage that has already finished on the same input is skipped. Inputs are identified by path
    only, so use a new output directory when tables or settings change.
    """
    input_dir = data_dir
    docs = read_documents(spark, data_dir)
    for name, apply_stage in stages:
        attempt_dir = _find_completed_attempt(spark, output_dir, name, input_dir)
        if attempt_dir is None:
            attempt_dir = _write_attempt(
                apply_stage(spark, docs, data_dir), output_dir, name, input_dir
            )
        log.info(
            "%s: %d rows in %s",
            name,
            _read_manifest(spark, attempt_dir)["n_rows"],
            attempt_dir,
        )
        input_dir = attempt_dir
        docs = spark.read.parquet(f"{attempt_dir}/{_DOCUMENTS_FILE}")
    return docs


def _read_manifest(spark: SparkSession, attempt_dir: str) -> dict:
    return storage.read_json(spark, f"{attempt_dir}/{_MANIFEST_FILE}")


def _find_completed_attempt(
    spark: SparkSession, output_dir: str, name: str, input_dir: str
) -> str | None:
    attempt_ids = storage.list_finished_dir_numbers(spark, output_dir, f"{name}-")
    attempt_dirs = (
        f"{output_dir}/{name}-{attempt_id}" for attempt_id in reversed(attempt_ids)
    )
    return next(
        (
            path
            for path in attempt_dirs
            if _read_manifest(spark, path)["input"] == input_dir
        ),
        None,
    )


def _write_attempt(docs: DataFrame, output_dir: str, name: str, input_dir: str) -> str:
    spark = docs.sparkSession
    attempt_ids = storage.list_dir_numbers(spark, output_dir, f"{name}-")
    attempt_dir = f"{output_dir}/{name}-{max(attempt_ids, default=-1) + 1}"
    n_rows = storage.write_table(docs, attempt_dir, _DOCUMENTS_FILE).count()
    storage.write_json(
        spark, f"{attempt_dir}/{_MANIFEST_FILE}", {"input": input_dir, "n_rows": n_rows}
    )
    storage.mark_finished(spark, attempt_dir)
    return attempt_dir
