"""Skew-resistant joins and cumulative sums for document DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    with_shuffle_hint,
)

MIN_SALTS = 128
RANGE_BITS = 11


def document_key(*extra_cols: str) -> Column:
    """Build the document join key: a struct of the id and a hash of the text and ``extra_cols``.

    Struct equality is null-safe on fields, so rows with a null or duplicate id still join to their
    own results.
    """
    return struct("doc_id", xxhash64("text", *extra_cols).alias("content")).alias("key")


def join_documents(docs: DataFrame, table: DataFrame, *extra_cols: str) -> DataFrame:
    """Join ``table`` to the documents on ``key``, adding each document as the struct ``row``.

    Documents are deduplicated by key. The text is shuffled only once.
    """
    keyed_docs = docs.select(
        document_key(*extra_cols), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs.join(with_shuffle_hint(table), "key")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by seeded hash, as a struct ``row`` and a ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Null and other labels are ignored, and
    conflicting labels resolve to 1.
    """
    sampled_labels = _sample_labels(docs.select("doc_id"), labels, max_rows, seed)
    doc_rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        doc_rows.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        .groupBy("doc_id", "label")
        .agg(min_by("row", xxhash64("row.text")).alias("row"))
    )


def join_salted(
    rows: DataFrame, table: DataFrame, *join_keys: str, spread_by: str
) -> DataFrame:
    """Inner join skewed ``rows`` to a ``table`` with few rows per join key, using salting.

    ``table`` is replicated only for the salts that occur, so rare keys add no overhead. There is at
    least one salt per shuffle partition, so a hot key spreads further as the cluster grows.
    """
    n_salts = max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    replicated = (
        salted.select(*join_keys, "salt")
        .distinct()
        .join(with_shuffle_hint(table), list(join_keys))
    )
    return salted.join(with_shuffle_hint(replicated), [*join_keys, "salt"]).drop("salt")


def join_broadcast_or_salted(
    rows: DataFrame,
    table: DataFrame,
    n_table_rows: int,
    *join_keys: str,
    spread_by: str,
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, and :func:`join_salted` otherwise."""
    if n_table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(join_keys))
    return join_salted(rows, table, *join_keys, spread_by=spread_by)


def with_cumulative_offset(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    size: Column,
    name: str,
    seed: int,
) -> DataFrame:
    """Add the exclusive cumulative sum of ``size`` within each non-null group as column ``name``.

    Rows are ordered by a seeded hash of the ``order`` columns. Each group is split into hash ranges
    that are summed separately, so a window over a whole group only sees one row per range.
    """
    order_hash = xxhash64(lit(seed), *order)
    bucketed = rows.withColumn("hash_range", shiftright(order_hash, 64 - RANGE_BITS))
    range_keys = [group_col, "hash_range"]
    cumulative_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("hash_range")
    )
    range_offsets = (
        bucketed.groupBy(range_keys)
        .agg(F.sum(size).alias("total"))
        .select(*range_keys, (cumulative_total - col("total")).alias("range_base"))
    )
    window = (
        Window.partitionBy(range_keys)
        .orderBy(order_hash, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("range_base") + F.sum(size).over(window) - size
    return bucketed.join(with_shuffle_hint(range_offsets), range_keys).select(
        *rows.columns, offset.alias(name)
    )


def _sample_labels(
    doc_ids: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return the labels of the ``max_rows`` labelled ids with the smallest hashes.

    A plain top-k would shuffle every id and then send each task's top ``max_rows`` to a single
    task. Instead, filter on a hash threshold and raise it until enough rows pass.
    """
    valid_labels = labels.filter(col("label").isin(0, 1))
    sample_hash = xxhash64(lit(seed), "doc_id")
    fraction = 2 * max_rows / max(valid_labels.count(), 1)
    while True:
        sampled = (
            valid_labels.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
            .groupBy("doc_id")
            .agg(F.max("label").cast("int").alias("label"))
            .join(with_shuffle_hint(doc_ids), "doc_id", "left_semi")
        )
        if fraction >= 1 or sampled.count() >= max_rows:
            return sampled.orderBy(sample_hash, "doc_id").limit(max_rows)
        fraction *= 4
