"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
every order. An estimate's reliability depends on how often its context was seen, so contexts are
bucketed by frequency and each bucket has its own weights. The weights are fitted by
expectation-maximisation (EM) on leave-one-out counts: each training document in turn is removed
from the counts and predicted from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthcast.llm.gram_counts import (
    CountedBlock,
    CountedCorpus,
    shuffle_files_freed_early,
)

MAX_ORDER = 4

# A bucket is identified by the longest observed context's order and the bit length of its count.
_BUCKETS_PER_ORDER = 64

# Held-out tokens are aggregated by bucket and by their estimates, quantized to half a bit. The
# resulting histogram grows only logarithmically with the corpus size.
_N_LEVELS = 128
_LEVELS_PER_DIGIT = 2

_SCORES_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class InterpolatedModel:
    """Corpus counts and interpolation weights: one row per bucket, from uniform to highest order."""

    corpus: CountedCorpus
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Score every row of the corpus, whether or not it was used for training.

        ``score`` is the log10 probability of the document's ``n_tokens`` tokens, of which
        ``n_known`` occur in training. ``base_score`` is the same under a baseline unigram model
        with add-0.5 smoothing. Out-of-vocabulary words share a single vocabulary entry.
        """
        weights = self.weights
        n_documents = self.corpus.n_documents
        n_tokens = self.corpus.n_tokens
        vocab_size = self.corpus.n_distinct + 1

        def score_block(counted_block: CountedBlock) -> pa.Table:
            block = counted_block.block
            counts = counted_block.counts
            bucket, estimates = _compute_mle_estimates(
                counted_block, counts, n_documents, n_tokens
            )
            probs = sum(
                w[bucket] * p for w, p in zip(weights.T, [1 / vocab_size, *estimates])
            )
            baseline_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * vocab_size)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "is_training": block.is_training,
                    "n_tokens": block.lengths,
                    "n_known": block.per_document(np.sign(counts[0])),
                    "base_score": block.per_document(np.log10(baseline_probs)),
                    "score": block.per_document(np.log10(probs)),
                }
            )

        perplexity = F.pow(10, -col("score") / col("n_tokens"))
        return self.corpus.map_blocks(score_block, _SCORES_SCHEMA).withColumn(
            "perplexity", perplexity
        )


@dataclass(frozen=True)
class DeletedInterpolation:
    """Fits an interpolated model on n-grams of up to ``order`` tokens.

    ``block_bytes`` limits a task's memory, and ``max_fan_out`` limits the rows that a block adds to
    a shuffle. Neither affects the counts.

    Tokens are words, with A-Z lowercased, plus one end token per text, so a null or empty text has
    one token. Long texts are not truncated. Duplicate rows are counted and scored once per
    occurrence, identical texts get the same score, and null ids are passed through. Other columns
    are not read. Without training rows every score is 0, and empty input gives empty output.
    """

    order: int = 3
    block_bytes: int = 8 << 20
    max_fan_out: int = 8192
    max_em_steps: int = 200
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(
                f"the order must be from 1 to {MAX_ORDER}, not {self.order}"
            )
        if min(self.block_bytes, self.max_fan_out) < 2:
            raise ValueError(f"block size and fan-out must be at least 2: {self}")

    def fit(self, docs: DataFrame, is_training: Column) -> InterpolatedModel:
        """Fit the model on the rows where ``is_training`` is true. Null is treated as false."""
        corpus = CountedCorpus.of(
            docs, is_training, self.order, self.block_bytes, self.max_fan_out
        )
        return InterpolatedModel(corpus, self._weights(*_held_out_counts(corpus)))

    def _weights(
        self, bucket: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Fit the weights by EM. A pseudocount of 1 per usable order keeps its weight positive."""
        bucket_order = (
            np.arange((self.order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
        )
        is_usable = np.arange(self.order + 1)[:, None] <= bucket_order
        weights = is_usable / is_usable.sum(axis=0)
        for _ in range(self.max_em_steps):
            joint = weights[:, bucket] * estimates
            soft_counts = joint * (token_counts / joint.sum(axis=0))
            expected = is_usable + np.stack(
                [np.bincount(bucket, c, len(bucket_order)) for c in soft_counts]
            )
            prev_weights = weights
            weights = expected / expected.sum(axis=0)
            if np.abs(weights - prev_weights).max() < self.tolerance:
                break
        return weights.T


def _held_out_counts(
    corpus: CountedCorpus,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin the training tokens and return each bin's bucket, leave-one-out estimates and count."""
    n_documents = corpus.n_documents
    n_tokens = corpus.n_tokens
    shape = ((corpus.order + 1) * _BUCKETS_PER_ORDER, *[_N_LEVELS] * corpus.order)

    def build_histogram(counted_block: CountedBlock) -> pa.Table:
        block = counted_block.block
        is_training = block.per_token(block.is_training)
        other_counts = (
            counted_block.counts - _in_document_counts(counted_block) * is_training
        )
        n_other_tokens = n_tokens - block.per_token(block.lengths * block.is_training)
        bucket, estimates = _compute_mle_estimates(
            counted_block, other_counts, max(n_documents - 1, 0), n_other_tokens
        )
        levels = (_quantize_estimates(estimate[is_training]) for estimate in estimates)
        bin_ids = np.ravel_multi_index((bucket[is_training], *levels), shape)
        return pa.table(list(np.unique(bin_ids, return_counts=True)), ["kind", "n"])

    block_histograms = corpus.map_blocks(build_histogram, "kind bigint, n bigint")
    with shuffle_files_freed_early(block_histograms.sparkSession):
        totals = (
            block_histograms.groupBy("kind")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .sort_by("kind")
        )
    bucket, *levels = np.unravel_index(totals["kind"].to_numpy(), shape)
    uniform = np.full(len(bucket), 1 / (corpus.n_distinct + 1))
    estimates = [
        (level > 0) * 0.5 ** ((level - 1) / _LEVELS_PER_DIGIT) for level in levels
    ]
    return bucket, np.stack([uniform, *estimates]), totals["n"].to_numpy()


def _in_document_counts(counted_block: CountedBlock) -> np.ndarray:
    """Count the occurrences of each token's n-grams within its own document."""
    doc_prefix = counted_block.block.per_token(
        np.arange(len(counted_block.block.lengths)) << 32
    )
    doc_counts = np.empty_like(counted_block.counts)
    for order_counts, ngram_ids in zip(doc_counts, counted_block.gram_nos):
        _, inverse, counts = np.unique(
            doc_prefix | ngram_ids, return_inverse=True, return_counts=True
        )
        order_counts[:] = counts[inverse]
    return doc_counts


def _compute_mle_estimates(
    counted_block: CountedBlock,
    counts: np.ndarray,
    n_documents: int,
    n_tokens: int | np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for every order.

    Every word is followed by another token, so a context's count equals that of the (n-1)-gram
    ending at the previous token.
    """
    bucket = np.broadcast_to(n_tokens > 0, counts[0].shape) * _BUCKETS_PER_ORDER
    estimates = [counts[0] / np.maximum(n_tokens, 1)]
    for order in range(2, len(counts) + 1):
        context_counts = counted_block.block.previous(counts[order - 2], n_documents)
        bucket = np.where(
            context_counts > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            bucket,
        )
        estimates.append(counts[order - 1] / np.maximum(context_counts, 1))
    return bucket, estimates


def _quantize_estimates(estimates: np.ndarray) -> np.ndarray:
    """Quantize estimates to negative log2 levels starting at 1. Level 0 is reserved for zero."""
    bits = -np.log2(np.where(estimates > 0, estimates, 1))
    return (estimates > 0) * (1 + np.rint(_LEVELS_PER_DIGIT * bits).astype(np.int64))
