"""Test that a large training set is sorted and unpacked once, however many passes MLlib makes."""

from dataclasses import replace

from pyspark.sql.functions import udf

from hearthcast.models import mllib
from hearthcast.models.forest import SHALLOW_FOREST


def test_large_fit_builds_same_trees_from_single_scan(spark, history, monkeypatch):
    forest = replace(SHALLOW_FOREST, n_trees=3)
    train = history.everything()
    monkeypatch.setattr(mllib, "_n_tasks", lambda _: 2)
    expected = forest.fit(train).fitted.toDebugString.splitlines()[1:]
    rows_read = spark.sparkContext.accumulator(0)
    original_arranged = mllib.arranged

    def count_row():
        rows_read.add(1)
        return True

    count_row_udf = udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        mllib,
        "arranged",
        lambda train_set: original_arranged(train_set).filter(count_row_udf()),
    )
    monkeypatch.setattr(mllib, "_MAX_ROWS_PER_TASK", train.n_rows // 2)
    assert forest.fit(train).fitted.toDebugString.splitlines()[1:] == expected
    assert rows_read.value == train.n_rows
