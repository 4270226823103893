"""A quality classifier: a factorisation machine on hashed word, structural and metadata features.

Feature interactions let it learn, for example, that repeated words are normal in a long text but
indicate low quality in a short one. The model has a fixed size, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from hearthcast.arrays import list_array_to_matrix
from hearthcast.llm.batches import (
    TokenizedTexts,
    to_line_buffer,
    map_in_chunks,
    ngram_hashes,
    expand_run_lengths,
)
from hearthcast.llm.factorisation import (
    FEATURES_TYPE,
    FactorisationMachine,
    predict_probabilities,
)
from hearthcast.llm.keys import sample_labelled_documents
from hearthcast.llm.model_files import load_model, save_model
from hearthcast.llm.text import null_to_empty
from hearthcast.sources.storage import stage_to_disk

QUALITY_THRESHOLD = 0.7

# Lookup tables for the byte classes whose ratios are used as features: uppercase letters, digits,
# sentence punctuation, other symbols, line feeds and non-ASCII.
_BYTE_CLASS_TABLES = [
    bytes(b in members for b in range(256))
    for members in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b".,;:?'\"()-",
        b"!#$%&*+/<=>@[\\]^_`{|}~",
        b"\n",
        range(0x80, 0x100),
    )
]
_N_STATISTICS = len(_BYTE_CLASS_TABLES) + 7


@dataclass(frozen=True)
class FeatureSpace:
    """The layout of a document's feature vector.

    Words are hashed into ``word_buckets`` and weighted by term frequency. The size class and the
    ``metadata`` columns are categorical features, hashed into ``metadata_buckets`` each.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 1 << 15
    metadata_buckets: int = 1 << 10

    @property
    def size(self) -> int:
        """The number of features."""
        return (
            self.word_buckets
            + _N_STATISTICS
            + self.metadata_buckets * (1 + len(self.metadata))
        )

    def categories(self) -> Column:
        """Return the one-hot index of each categorical feature. Null is its own category."""
        size_class = floor(log2(octet_length(null_to_empty()) + 1))
        values = [size_class, *(col(name).cast("string") for name in self.metadata)]
        offsets = range(
            self.word_buckets + _N_STATISTICS, self.size, self.metadata_buckets
        )
        buckets = (
            pmod(xxhash64(value), lit(self.metadata_buckets)) for value in values
        )
        return array(*(offset + bucket for offset, bucket in zip(offsets, buckets)))

    def rows(self, texts: pa.Array, categories: pa.Array) -> pa.ListArray:
        """Build the sparse feature vectors for a batch of documents."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        text_idx = expand_run_lengths(words.counts)[0]
        buckets = (hashes % np.uint64(self.word_buckets)).astype(np.int64)
        word_idx, counts = np.unique(text_idx * self.size + buckets, return_counts=True)

        row_offsets = np.arange(len(texts) + 1) * self.size
        statistic_idx = (
            row_offsets[:-1, None] + self.word_buckets + np.arange(_N_STATISTICS)
        )
        category_idx = row_offsets[:-1, None] + list_array_to_matrix(categories)
        flat_idx = np.concatenate(
            [word_idx, statistic_idx.ravel(), category_idx.ravel()]
        )
        frequencies = counts / words.counts[word_idx // self.size]
        statistics = _structural_features(texts, words, hashes).ravel()
        values = np.concatenate([frequencies, statistics, np.ones(category_idx.size)])

        order = flat_idx.argsort(kind="stable")
        fields = [
            (flat_idx[order] % self.size).astype(np.int32),
            values[order].astype(np.float32),
        ]
        entries = pa.StructArray.from_arrays(fields, ["index", "value"])
        return pa.ListArray.from_arrays(
            flat_idx[order].searchsorted(row_offsets).astype("i4"), entries
        )


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine fitted on ``n_examples`` documents.

    Each row is scored independently on its full text, so duplicate rows and identical texts get
    the same score, and null ids are passed through. Null text is scored as an empty string. Only
    the text and metadata columns are used as features. Empty input produces empty output.
    """

    space: FeatureSpace
    parameters: np.ndarray
    n_examples: int

    def score(self) -> Column:
        """Return the probability that a document is high quality, or 0.5 without training data."""

        def score_chunk(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                predict_probabilities(
                    self.parameters, self.space.rows(texts, categories)
                )
            )

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return map_in_chunks(score_chunk, texts, categories)

        return predict_quality("text", self.space.categories())

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``score`` of every row."""
        return docs.select("doc_id", self.score().alias("score"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Keep rows scoring at least ``threshold``, or all rows if there was no training data."""
        return docs.filter(self.score() >= threshold) if self.n_examples else docs

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory."""
        config = asdict(self.space) | {"n_examples": self.n_examples}
        save_model(spark, model_dir, type(self), config, self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        config, parameters = load_model(spark, model_dir, cls)
        metadata = tuple(config.pop("metadata"))
        n_examples = config.pop("n_examples")
        return cls(FeatureSpace(metadata, **config), parameters, n_examples)


@dataclass(frozen=True)
class QualityClassifier:
    """Trains on at most ``max_fit_rows`` labelled documents, sampled by a seeded hash."""

    space: FeatureSpace = FeatureSpace()
    machine: FactorisationMachine = FactorisationMachine()
    max_fit_rows: int = 20_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on each ``doc_id``'s ``label`` (1 for good, 0 for bad). Null labels are ignored."""

        @arrow_udf(FEATURES_TYPE)
        def extract_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return map_in_chunks(self.space.rows, texts, categories)

        projected = docs.select(
            *dict.fromkeys(["doc_id", "text", *self.space.metadata])
        )
        encoded = projected.select(
            "doc_id", "text", self.space.categories().alias("categories")
        )
        sample = sample_labelled_documents(
            encoded, labels, self.max_fit_rows, self.machine.seed
        )
        features = extract_features("row.text", "row.categories").alias("features")
        examples = stage_to_disk(
            sample.select("doc_id", "label", features), "quality_examples"
        )
        n_rows = examples.count()
        return QualityModel(
            self.space, self.machine.fit(examples, n_rows, self.space.size), n_rows
        )


def _structural_features(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    """Return one row per text: a constant 1, followed by the square roots of structural ratios."""
    lines, bounds = to_line_buffer(texts)
    n_bytes = np.diff(bounds)
    n_words = words.counts + 1
    class_masks = (
        np.frombuffer(lines.translate(table), np.uint8) for table in _BYTE_CLASS_TABLES
    )
    byte_counts = [
        np.add.reduceat(mask, bounds[:-1], dtype=np.uint32) for mask in class_masks
    ]

    text_idx, position = expand_run_lengths(words.counts)
    is_bigram = position[1:] > 0
    bigram_text_idx = text_idx[1:][is_bigram]
    repeat_counts = [
        _count_duplicate_hashes(text_idx, hashes, len(texts)),
        _count_duplicate_hashes(
            bigram_text_idx, ngram_hashes(hashes, 2)[is_bigram], len(texts)
        ),
        np.bincount(
            bigram_text_idx, (hashes[1:] == hashes[:-1])[is_bigram], len(texts)
        ),
    ]
    n_short_words = np.bincount(text_idx, np.diff(words.offsets) <= 4, len(texts))
    ratios = [count / n_bytes for count in (*byte_counts, words.counts)]
    ratios += [count / n_words for count in (*repeat_counts, n_short_words, 1)]
    return np.sqrt(np.column_stack([np.ones(len(texts)), *ratios]))


def _count_duplicate_hashes(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the hashes in each text that repeat an earlier one, comparing only the top 40 bits."""
    keys = np.sort(text_idx << 40 | (hashes >> 24).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)
