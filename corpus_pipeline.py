"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the data directory, which contains the
labels and the benchmark. Its result is written to shared storage before the next stage starts, so
losing an executor never requires recomputing more than part of one stage.

Run it with ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hearthcast.llm.decontamination import Winnowing
from hearthcast.llm.mixing import BlockMixer
from hearthcast.llm.queries import N_SHARDS, cyclic_weights, fit_quality_model
from hearthcast.llm.sharding import assign_shards
from hearthcast.llm.simhash import SimHash
from hearthcast.llm.stages import run_stages
from hearthcast.llm.tables import read_benchmark
from hearthcast.session import build_session
from hearthcast.sources.storage import create_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, keeping those exactly at the threshold.

    Each document is scored independently on its full text, with null treated as empty. If there
    are no labels, all rows are kept.
    """
    return fit_quality_model(spark, docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and empty texts form one cluster."""
    return SimHash().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    return Winnowing().decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    A document appears up to three times with the same id, trimmed to its sampled blocks, and
    ``n_chars`` is recomputed. Texts with no words are dropped, and duplicate rows count as one
    document.
    """
    mixed_df = BlockMixer().mix(docs, cyclic_weights).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` by id and a unique ``slot``, overwriting those columns."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the sharded training mix from the documents in ``sf_dir``.

    Every stage preserves extra columns, regardless of their names, and accepts empty input.

    If ``output_dir`` is given, each stage's result is checkpointed there, and an interrupted run
    resumes from the first incomplete stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, output_dir or create_scratch_dir(spark, "pipeline")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, logging each stage's output location."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="folder for the result of every stage")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthcast").setLevel(logging.INFO)
    run(
        SparkSession.getActiveSession() or build_session(),
        args.input_dir,
        args.output_dir,
    )


if __name__ == "__main__":
    main()
