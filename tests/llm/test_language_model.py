import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from hearthcast.llm.language_model import DeletedInterpolation
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    ascii_lower,
    split_on_whitespace,
)


def generate_markov_text(seed, n_words=60):
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(n_words):
        words.append(
            (3 * words[-1] + words[-2]) % 17
            if rng.random() < 0.8
            else rng.randrange(25)
        )
    return " ".join(f"W{word}" for word in words)


def trigrams(text):
    tokens = ["<s> ", "<s> ", *split_on_whitespace(ascii_lower(text)), "</s> "]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    ngrams = [
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def reference_ngram_estimates(trigram, ngram_counts, context_counts, vocab_size):
    suffixes = [trigram[start:] for start in (2, 1, 0)]
    nonzero_counts = [
        context_counts[ngram[:-1]] for ngram in suffixes if context_counts[ngram[:-1]]
    ]
    bucket = 64 * len(nonzero_counts) + (
        nonzero_counts[-1].bit_length() if len(nonzero_counts) > 1 else 0
    )
    return bucket, [
        1 / vocab_size,
        *(ngram_counts[g] / max(context_counts[g[:-1]], 1) for g in suffixes),
    ]


@pytest.mark.parametrize("max_fan_out", [8192, 9])
def test_scores_match_reference_implementation(spark, max_fan_out):
    rows = [(i, generate_markov_text(i), "web") for i in range(100)] + EDGE_CASE_ROWS
    docs = documents(spark, rows).repartition(3)
    estimator = DeletedInterpolation(block_bytes=8000, max_fan_out=max_fan_out)
    model = estimator.fit(docs, col("doc_id") % 5 != 1)
    ngram_counts, context_counts = count_ngrams(
        text for doc_id, text, _ in rows if doc_id is not None and doc_id % 5 != 1
    )
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    scores = model.scores().collect()
    assert len(scores) == len(rows) and model.corpus.blocks.count() > 3
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in scores:
        doc_trigrams = trigrams(texts[row.doc_id])
        unigram_counts = [ngram_counts[ngram[2:]] for ngram in doc_trigrams]
        estimates = (
            reference_ngram_estimates(ngram, ngram_counts, context_counts, vocab_size)
            for ngram in doc_trigrams
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_trigrams),
            np.count_nonzero(unigram_counts),
        )
        base_probs = (
            (n + 0.5) / (context_counts[()] + vocab_size / 2) for n in unigram_counts
        )
        assert row.base_score == approx(sum(map(log10, base_probs)))
        assert row.score == approx(
            sum(log10(model.weights[bucket] @ probs) for bucket, probs in estimates)
        )


def test_weights_maximise_leave_one_document_out_likelihood(spark):
    texts = [generate_markov_text(i) for i in range(80)]
    model = DeletedInterpolation().fit(
        documents(spark, enumerate(texts)), col("doc_id") < 70
    )
    ngram_counts, context_counts = count_ngrams(texts[:70])
    held_out = defaultdict(list)
    for text in texts[:70]:
        doc_ngram_counts, doc_context_counts = count_ngrams([text])
        leave_one_out_stats = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
            model.corpus.n_distinct + 1,
        )
        for bucket, probs in (
            reference_ngram_estimates(ngram, *leave_one_out_stats)
            for ngram in trigrams(text)
        ):
            held_out[bucket].append(probs)
    for bucket, probs in held_out.items():
        joint = model.weights[bucket] * probs
        expected = (joint.T / joint.sum(axis=1)).sum(axis=1) + (
            model.weights[bucket] > 0
        )
        assert expected / expected.sum() == approx(model.weights[bucket], abs=0.02)
    assert model.weights.sum(axis=1) == approx(1)

    unseen = model.scores().filter("NOT is_training").collect()
    assert len(unseen) == 10
    assert sum(row.score for row in unseen) > 0.7 * sum(
        row.base_score for row in unseen
    )


def test_scores_are_zero_without_training_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:5])
    scores = collect_by_doc_id(
        DeletedInterpolation(order=2).fit(docs, lit(False)).scores()
    )
    assert {(row.n_known, row.base_score, row.score) for row in scores.values()} == {
        (0, 0, 0)
    }
    assert (
        DeletedInterpolation(order=1).fit(docs.limit(0), lit(True)).scores().count()
        == 0
    )
