"""The duplicates and low-quality documents injected in these tests are synthetic."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hearthcast.sources.storage import stage_to_disk
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    split_on_whitespace,
)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    labelled_pdf = docs_pdf.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    high_quality_pdf = (
        labelled_pdf.drop_duplicates("text", keep=False)
        .query("quality == 1")
        .nlargest(2, "n_chars")
    )
    benchmark_text = pd.read_parquet(f"{data_dir}/benchmark.parquet").text[0]
    injected_docs = {
        5001: "$$$ ".join(high_quality_pdf.text.iloc[0].split()),
        5002: high_quality_pdf.text.iloc[0],
        5003: f"{high_quality_pdf.text.iloc[1][:1500]} {benchmark_text}",
    }
    rows = [
        *docs_pdf[["doc_id", "text", "source"]].itertuples(index=False),
        *injected_docs.items(),
    ]
    docs = documents(spark, rows)
    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = stage_to_disk(apply_stage(spark, docs, data_dir), name)
        assert name == "sharding" or docs.dtypes == input_df.dtypes
        stage_outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    word_counts = {
        name: sum(len(split_on_whitespace(r.text)) for r in rows)
        for name, rows in stage_outputs.items()
    }
    remaining_injected_ids = [
        sorted(injected_docs.keys() & stage_ids) for stage_ids in id_counts.values()
    ]
    assert remaining_injected_ids == [[5002, 5003], [5003], [], [], []]
    assert set(labelled_pdf.doc_id[labelled_pdf.quality == 1]) <= set(
        id_counts["quality"]
    )
    assert len(id_counts["decontamination"]) > 0.7 * len(docs_pdf)
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) == 3
    )
    assert word_counts["mixing"] == pytest.approx(
        word_counts["decontamination"], abs=docs_pdf.source.nunique()
    )
    assert id_counts["sharding"] == id_counts["mixing"]
    assert len({(row.shard, row.slot) for row in stage_outputs["sharding"]}) == len(
        stage_outputs["mixing"]
    )


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, data_dir, name, apply_stage
):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, generate_prose(1), "web")])
    docs = docs.withColumn("lang", lit(None).cast("string"))
    result = apply_stage(spark, docs, data_dir)
    assert result.drop("shard", "slot").dtypes == docs.drop("shard", "slot").dtypes
    assert {(row.key, row.row, row["a.b"]) for row in result.collect()} == {
        ("key", "row", "a.b")
    }


def test_empty_corpus_passes_through_all_stages(spark, data_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{data_dir}/{table}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.count(), result.columns[-2:]) == (0, ["shard", "slot"])
