"""The insults and their obfuscated forms in these tests are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from hearthcast.llm.deobfuscation import _viterbi
from hearthcast.llm.quality import QualityModel
from hearthcast.llm.toxicity import ToxicityClassifier, ToxicityModel
from hearthcast.sources.schemas import SourceError
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    labels,
    generate_prose,
)

INSULTS = ("idiot", "stupid", "loser", "fool")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "s t u p i d": "stupid",
    "$tuuuuup1d": "stupid",
    "L.O.S.E.R!": "LOSER!",
    "l 0 s 3 r": "loser",
    "id*ot": "idiot",
    "stu-pid": "stupid",
    f"f{'o' * 300}l": "fool",
    "f00l in 2024, for $5": "fool in 2024, for $5",
}


def make_doc_text(doc_id):
    insults = (
        f" {INSULTS[doc_id % 4]} an {INSULTS[doc_id // 4 % 4]}."
        if doc_id % 5 == 0
        else ""
    )
    return generate_prose(doc_id) + insults


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(i, make_doc_text(i), "web") for i in range(600)] + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels_by_id = {i: int(i % 5 == 0) for i in range(400)} | {
        900: 1,
        901: None,
        908: 0,
    }
    return ToxicityClassifier().fit(docs, labels(spark, labels_by_id))


def deobfuscate_docs(model, docs):
    return [
        row[0] for row in docs.select(model.deobfuscator.restore(col("text"))).collect()
    ]


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    texts = [*OBFUSCATIONS, None, "", generate_prose(777, 2000), EDGE_CASE_ROWS[4][1]]
    actual = deobfuscate_docs(model, documents(spark, enumerate(texts)))
    assert actual == [OBFUSCATIONS.get(text, text or "") for text in texts]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    ngram_costs = rng.random(1 << 20) * 4
    symbols = rng.integers(0, 4, (15, 3))
    costs = rng.random((15, 3)) * 3
    costs[rng.random(15) < 0.3, 1] = np.inf
    starts = np.array([0, 7, 8])
    contexts = np.array([0, 5, 70])

    def compute_path_cost(path, start, context):
        total = 0
        for pos, candidate in enumerate(path, start):
            total += costs[pos, candidate]
            if candidate != 1:
                ngram = context << 5 | symbols[pos, candidate]
                total = total + ngram_costs[ngram]
                context = ngram % (1 << 15) * (ngram % 32 > 0)
        return total

    expected = []
    for start, length, context in zip(starts, (7, 1, 7), contexts):
        expected += min(
            product(range(3), repeat=length),
            key=lambda path: compute_path_cost(path, start, context),
        )
    assert list(_viterbi(symbols, costs, starts, contexts, ngram_costs)) == expected


def test_classifies_unlabelled_documents(docs, model):
    flagged_df = model.scores(docs.filter("doc_id >= 400")).filter("score >= 0.5")
    assert sorted(collect_by_doc_id(flagged_df)) == list(range(400, 600, 5))


def test_obfuscated_and_plain_insults_score_equally_even_at_end_of_long_text(
    spark, model
):
    suffixes = ["stupid idiot loser", "5tup1d i d i o t l0000ser"]
    rows = [
        (n + i, f"{generate_prose(n, n)} {suffix}")
        for n in (50, 20_000)
        for i, suffix in enumerate(suffixes)
    ]
    actual = collect_by_doc_id(model.scores(documents(spark, rows + rows[1:2])))
    assert actual[50][1:] == actual[51][1:] and actual[20_000][1:] == actual[20_001][1:]
    assert actual[50].score > actual[20_000].score > 0.5


def test_edge_case_rows_score_as_non_toxic(spark, model):
    actual = model.scores(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [0 < row.score < 0.1 for row in actual] == [True] * len(set(EDGE_CASE_ROWS))
    assert model.scores(documents(spark, [])).count() == 0


def test_scores_are_zero_without_toxic_examples(spark, docs):
    model = ToxicityClassifier().fit(docs.limit(0), labels(spark, {}))
    assert {row.score for row in model.scores(docs).collect()} == {0}


def test_save_and_load_preserves_scores_and_rejects_wrong_model_type(
    spark, model, tmp_path
):
    model_dir = f"{tmp_path}/model"
    docs = documents(spark, enumerate(OBFUSCATIONS))
    model.save(spark, model_dir)
    assert collect_by_doc_id(
        ToxicityModel.load(spark, model_dir).scores(docs)
    ) == collect_by_doc_id(model.scores(docs))
    with pytest.raises(SourceError, match="no QualityModel"):
        QualityModel.load(spark, model_dir)
