"""Readers for the corpus tables in a data directory. Each validates the required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthcast.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return read_table(
        spark, data_dir, "documents", {"doc_id": "bigint", "text": "string"}
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column as ``doc_id`` and ``label``. Not every document is labelled."""
    labels = read_table(
        spark, data_dir, "labels", {"doc_id": "bigint", label_col: "int"}
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return read_table(spark, data_dir, "benchmark", {"text": "string"})


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    return read_table(spark, data_dir, "pages", schema)
