"""Keep a stored feature table up to date.

New data also changes historical rows: labels become known, monthly home values arrive late, and a
series' first value is backward-filled through all history. Because any date can change, a refresh
compares all rows and writes only those that differ.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.plans.inputs import build_standard_features
from hearthcast.settings import LABEL, ROW_KEY
from hearthcast.sources import storage
from hearthcast.sources.keyed_table import DELETED, KeyedTable
from hearthcast.sources.schemas import SchemaSpec
from hearthcast.sources.tables import read_sources

QUARTER_DAYS = 91


def sync_table(table: KeyedTable, source_df: DataFrame) -> int:
    """Sync ``table`` to ``source_df``, writing only inserts, updates and deletes. Return the batch number."""
    key_cols = list(table.keys)
    value_schema = {
        name: dtype for name, dtype in table.layout.items() if name not in key_cols
    }
    stored_hashes_df = table.read().select(
        *key_cols, _row_hash(value_schema).alias("old")
    )
    changes_df = (
        source_df.select(*key_cols, *value_schema, lit(False).alias(DELETED))
        .join(with_shuffle_hint(stored_hashes_df), key_cols, "full")
        .withColumn(DELETED, col(DELETED).isNull())
        .filter(col(DELETED) | ~_row_hash(value_schema).eqNullSafe(col("old")))
    )
    batch_no = table.next_batch()
    table.upsert(changes_df, batch_no)
    return batch_no


def _row_hash(schema: SchemaSpec) -> Column:
    """Compute a 128-bit hash of a row's values, so that the stored values need not be shuffled.

    Spark's hash skips nulls, so each column's null flag is hashed too, as is the JSON form of
    nested values.
    """
    hash_inputs = []
    for name, dtype in schema.items():
        value = col(name).cast(dtype)
        hash_inputs += [value.isNull(), value]
        if "<" in dtype:
            hash_inputs.append(to_json(value))
    return struct(
        *(xxhash64(lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low"))
    )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_back: int = QUARTER_DAYS,
) -> DataFrame:
    """Refresh the stored feature table and report each row as inserted, updated or unchanged.

    The first run initializes the table from the sources as of ``days_back`` days before their
    last price week, and so reports the changes since that cutoff.
    """
    sources = read_sources(spark, data_dir)
    features_df = build_standard_features(sources)
    output_path = storage.resolve_output_dir(spark, output_dir, "refresh_feature_table")
    table = KeyedTable(
        spark, f"{output_path}/current_features", dict(features_df.dtypes), ROW_KEY
    )
    if not table.batches():
        cutoff_date = sources.price.dates[-1] - timedelta(days_back)
        table.upsert(build_standard_features(sources.until(cutoff_date)), 0)
    batch_no = sync_table(table, features_df)

    previous_labels_df = (
        table.only(LABEL).read(before=batch_no).withColumnRenamed(LABEL, "old_went_up")
    )
    written_keys_df = table.read_batch(batch_no).select(
        *ROW_KEY, lit(True).alias("was_written")
    )
    status = (
        when(col("old_went_up").isNull(), "inserted")
        .when(col("was_written"), "updated")
        .otherwise("unchanged")
    )
    return (
        table.only("adj_price", "next_quarter", LABEL)
        .read()
        .join(with_shuffle_hint(previous_labels_df), list(ROW_KEY), "left")
        .join(with_shuffle_hint(written_keys_df), list(ROW_KEY), "left")
        .select(
            *ROW_KEY,
            status.alias("status"),
            "adj_price",
            "next_quarter",
            LABEL,
            "old_went_up",
        )
    )
