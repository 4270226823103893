import pytest
from pyspark.sql.functions import lit, xxhash64

from hearthcast.llm.keys import sample_labelled_documents
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("step", [1, 20, 500])
def test_sample_selects_smallest_hashes_regardless_of_join_selectivity(spark, step):
    docs = spark.range(0, 5000, step).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 3) AS label")
    valid_labels = labels.filter("label < 2").join(docs, "doc_id", "left_semi")
    expected = valid_labels.orderBy(xxhash64(lit(7), "doc_id")).limit(25)
    assert collect_sorted_tuples(
        sample_labelled_documents(docs, labels, 25, seed=7).drop("row")
    ) == collect_sorted_tuples(expected)


def test_labels_and_doc_ids_are_filtered_by_hash_before_shuffle(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(4000).selectExpr("id AS doc_id", "int(id % 2) AS label")
    plan = (
        sample_labelled_documents(docs, labels, 25, seed=7)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        sum("Filter" in line and "xxhash64" in line for line in plan.splitlines()) >= 2
    )
