"""Queries that run each corpus operator on a data directory with its production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from hearthcast.llm.archiving import read_archive_index, archive_pages
from hearthcast.llm.decontamination import Winnowing
from hearthcast.llm.language_model import DeletedInterpolation
from hearthcast.llm.licenses import scan_licenses
from hearthcast.llm.line_rules import LineRules
from hearthcast.llm.mixing import BlockMixer, Source
from hearthcast.llm.quality import QUALITY_THRESHOLD, QualityClassifier, QualityModel
from hearthcast.llm.sharding import assign_shards, compute_shard_id
from hearthcast.llm.simhash import SimHash
from hearthcast.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from hearthcast.llm.text import id_hash_bucket, null_to_empty
from hearthcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from hearthcast.sources.storage import create_scratch_dir

N_SHARDS = 40


def cyclic_weights(sources: Sequence[Source]) -> list[float]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier, holding out the labels of a quarter of ``docs``."""
    labels = read_labels(spark, data_dir, "quality")
    return QualityClassifier().fit(docs, labels.filter(~_is_held_out_for_quality()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    scores = fit_quality_model(spark, docs, data_dir).scores(docs)
    return _with_predictions(scores, _is_held_out_for_quality(), QUALITY_THRESHOLD)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files, then read them back and return the archive index.

    The files are retained if ``archive_dir`` is set, which must be a new directory.
    """
    output_dir = archive_dir or create_scratch_dir(spark, "archive")
    archive_pages(read_pages(spark, data_dir), output_dir)
    return read_archive_index(spark, output_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = SimHash().groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix with cyclic source weights."""
    return BlockMixer().mix(read_documents(spark, data_dir), cyclic_weights).usage()


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, the lines removed by cleaning, and whether it is kept."""
    return LineRules().report(read_documents(spark, data_dir)).drop("clean_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms. A fifth of labels are held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = id_hash_bucket(5) == 0
    labels = read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    scores = ToxicityClassifier().fit(docs, labels).scores(docs)
    return _with_predictions(scores, is_held_out, TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a digest of the matched ids."""
    overlaps = Winnowing().overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = _join_distinct_sorted(col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    model = DeletedInterpolation().fit(
        read_documents(spark, data_dir), id_hash_bucket(5) != 1
    )
    return model.scores().select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.corpus.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and where it mentions the four most common families.

    These base mentions are counted and labelled even when a longer detection suppresses them.
    """
    base_mentions = F.filter("detections", lambda detection: detection.kind == "family")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_mentions).cast("bigint").alias("n_base"),
        array_min(base_mentions.start).cast("bigint").alias("first_word"),
        array_max(base_mentions.start).cast("bigint").alias("last_word"),
        _join_distinct_sorted(base_mentions.label).alias("base_labels"),
        _join_distinct_sorted(concat(base_mentions.label, "labels")).alias("labels"),
        "score",
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    ``grown_shard`` is its shard after adding one more shard. The size includes 16 bytes of
    overhead per record. ``law`` records that shard assignment depends only on the key.
    """
    text_bytes = null_to_empty().cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(records, n_shards)
    return assigned.withColumn("grown_shard", compute_shard_id(assigned, n_shards + 1))


def _is_held_out_for_quality() -> Column:
    return id_hash_bucket(4) == 2


def _with_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
