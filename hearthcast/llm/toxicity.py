"""Toxicity scoring on deobfuscated text.

The deobfuscated text is split into terms: its words and their stems. In a noisy-OR model, each
term can independently make a document toxic in two ways: through its presence, which captures
outright insults regardless of text length, and through its density, which captures words that also
occur occasionally in clean text. Candidate terms are selected by their counts in labelled
documents. Expectation-maximisation then down-weights those that merely co-occur with toxic terms.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    flatten,
    length,
    lit,
    lower,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from hearthcast.llm.deobfuscation import Deobfuscator
from hearthcast.llm.keys import document_key, sample_labelled_documents
from hearthcast.llm.model_files import load_model, save_model
from hearthcast.llm.text import NON_ALPHANUMERIC, split_words
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.sources.schemas import create_small_df
from hearthcast.sources.storage import stage_to_disk

TOXICITY_THRESHOLD = 0.5
STEM_LENGTHS = (4, 5, 6, 7)

# A term's density is its count in a short text, and its count per this many words in a long one.
DENSITY_WORDS = 300

# Bias term present in every document. It models toxicity that no other term explains.
_BACKGROUND_TERM = ""
_EM_STEPS = 100

# Fewer than one term in 20,000 reaches this log-likelihood ratio by chance.
_SIGNIFICANCE_THRESHOLD = 10.0

# Pseudo-counts for presence and density in clean documents. A high presence hazard therefore
# requires many examples.
_PRIOR_EXPOSURES = np.array([[0.25], [0.1]])


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and two hazards per known term: for presence, and per unit of density.

    A document whose hazards sum to ``h`` is toxic with probability ``1 - exp(-h)``.
    """

    deobfuscator: Deobfuscator
    hazards: Mapping[str, tuple[float, float]]

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``score`` from 0 to 1, and matched ``terms``.

        Texts are deobfuscated and scored in full. Null or empty text gets the background
        probability, and identical texts get the same score. Duplicate rows collapse into one, and
        a null id is treated like any other. Other columns are not read. Empty input produces
        empty output.
        """
        entries = ((term, *hazards) for term, hazards in self.hazards.items())
        lexicon = create_small_df(
            docs.sparkSession, entries, "term string, once double, dense double"
        )
        deobfuscated = docs.select(
            document_key(), self.deobfuscator.restore(col("text"))
        )
        matches = _match_lexicon(
            deobfuscated.toDF("key", "restored"), lexicon, len(self.hazards)
        )
        hazard = (col("once") + col("dense") * col("density")).alias("hazard")
        term_hazards = sort_array(collect_list(struct("term", hazard)))
        total_hazard = aggregate(term_hazards.hazard, lit(0.0), lambda acc, x: acc + x)
        terms = array_remove(term_hazards.term, _BACKGROUND_TERM).alias("terms")
        scored = matches.groupBy("key").agg(
            (1 - exp(-total_hazard)).alias("score"), terms
        )
        return scored.select("key.doc_id", "score", "terms")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the hazards and the character model to a new directory."""
        gram_costs = self.deobfuscator.gram_costs.value
        save_model(spark, model_dir, type(self), dict(self.hazards), gram_costs)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        hazards, gram_costs = load_model(spark, model_dir, cls)
        deobfuscator = Deobfuscator(spark.sparkContext.broadcast(gram_costs))
        return cls(deobfuscator, {term: tuple(pair) for term, pair in hazards.items()})


@dataclass(frozen=True)
class ToxicityClassifier:
    """Trains on at most ``max_fit_rows`` labelled documents, sampled by a seeded hash.

    Candidates are the top ``max_terms`` terms by z-score whose toxic rate exceeds the base rate by
    at least ``min_z`` standard errors. The character model is fitted on all documents.
    """

    max_fit_rows: int = 20_000
    max_terms: int = 20_000
    min_z: float = 3.0
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on each ``doc_id``'s ``label`` (1 for toxic). Null labels are ignored.

        Without toxic examples, every score is 0.
        """
        deobfuscator = Deobfuscator.fit(docs)
        texts = docs.select("doc_id", "text")
        sample = sample_labelled_documents(
            texts, labels, self.max_fit_rows, self.seed
        ).select(
            struct("doc_id", "label").alias("key"),
            deobfuscator.restore(col("row.text")).alias("restored"),
        )
        examples = stage_to_disk(sample, "toxicity_examples")
        n_rows, n_toxic = examples.agg(count("*"), F.sum("key.label")).first()
        if not n_toxic:
            return ToxicityModel(deobfuscator, {_BACKGROUND_TERM: (0.0, 0.0)})

        terms = [_BACKGROUND_TERM, *self._suspects(examples, n_toxic / (n_rows + 1))]
        lexicon = create_small_df(
            docs.sparkSession, enumerate(terms), "term_no int, term string"
        )
        matches = stage_to_disk(
            _match_lexicon(examples, lexicon, len(terms)), "toxicity_matches"
        )
        exposures = matches.groupBy("term_no").agg(
            count("*"), F.round(F.sum("density"), 6)
        )
        toxic_matches = matches.filter("key.label = 1").select(
            "key.doc_id", "term_no", "density"
        )
        hazards = _fit_noisy_or(
            toxic_matches.toArrow().sort_by(
                [("doc_id", "ascending"), ("term_no", "ascending")]
            ),
            np.stack(exposures.toArrow().sort_by("term_no").columns[1:]),
        )
        term_hazards = {
            term: tuple(pair)
            for term, pair in zip(terms, hazards.T.tolist())
            if any(pair)
        }
        return ToxicityModel(deobfuscator, term_hazards)

    def _suspects(self, examples: DataFrame, base_rate: float) -> list[str]:
        """Select the candidate terms that are significantly associated with toxicity."""
        distinct_terms = array_distinct(
            flatten(transform(array_distinct(_tokenize_restored()), _expand_terms))
        )
        expected = col("n") * base_rate
        z_score = (col("n_toxic") - expected) / sqrt(expected * (1 - base_rate))
        top_terms = (
            examples.select("key.label", explode(distinct_terms).alias("term"))
            .groupBy("term")
            .agg(count("*").alias("n"), F.sum("label").alias("n_toxic"))
            .filter((col("n_toxic") > 1) & (z_score >= self.min_z))
            .orderBy(z_score.desc(), "term")
            .limit(self.max_terms)
        )
        return [row.term for row in top_terms.collect()]


def _tokenize_restored() -> Column:
    return split_words(lower("restored"), NON_ALPHANUMERIC)


def _expand_terms(word: Column) -> Column:
    """Return an array of the word and its prefix stems, each marked with a trailing hyphen."""
    stems = (concat(substring(word, 1, n), lit("-")) for n in STEM_LENGTHS)
    n_stems = sum((length(word) > n).cast("int") for n in STEM_LENGTHS)
    return F.slice(array(word, *stems), 1, 1 + n_stems)


def _match_lexicon(docs: DataFrame, lexicon: DataFrame, n_terms: int) -> DataFrame:
    """Join the terms of each ``key``'s ``restored`` text to the lexicon and add their ``density``.

    Only the few matching rows are shuffled. The background term occurs once per row, so its count
    gives the number of copies of a duplicated row and is used to normalise the other counts.
    """
    term_counts = (
        docs.select("key", explode(array(_tokenize_restored())).alias("words"))
        .withColumn("n_words", size("words"))
        .select(
            "key",
            "n_words",
            explode(array_append("words", _BACKGROUND_TERM)).alias("word"),
        )
        .select("key", "n_words", explode(_expand_terms(col("word"))).alias("term"))
        .join(broadcast_if_small(lexicon, n_terms), "term")
        .groupBy("key", "n_words", *lexicon.columns)
        .count()
    )
    background_count = when(col("term") == _BACKGROUND_TERM, col("count"))
    n_occurrences = col("count") / F.max(background_count).over(
        Window.partitionBy("key")
    )
    density = n_occurrences * DENSITY_WORDS / (col("n_words") + DENSITY_WORDS)
    return term_counts.select("key", *lexicon.columns, density.alias("density"))


def _fit_noisy_or(toxic_matches: pa.Table, exposures: np.ndarray) -> np.ndarray:
    """Estimate each term's presence and density hazards by EM from its matches in toxic documents.

    ``exposures`` holds each term's presence and density summed over all documents. Terms that are
    not statistically significant have their expected count discounted by one document. The
    background (term 0) gets a pseudo-count of half a document, which keeps its hazard above 0.
    """
    doc_idx = np.unique(toxic_matches["doc_id"].to_numpy(), return_inverse=True)[1]
    term_idx = toxic_matches["term_no"].to_numpy()
    features = np.stack(
        [np.ones(len(term_idx)), toxic_matches["density"].to_numpy() * (term_idx > 0)]
    )
    discounts = 1.0 * (
        _log_likelihood_ratio(np.bincount(term_idx), exposures[0])
        < _SIGNIFICANCE_THRESHOLD
    )
    discounts[0] = -0.5
    responsibilities = features / np.bincount(doc_idx, features.sum(axis=0))[doc_idx]
    active_discounts = 0
    for _ in range(_EM_STEPS):
        expected_counts = np.stack(
            [np.bincount(term_idx, weights) for weights in responsibilities]
        )
        shrinkage = 1 - active_discounts / expected_counts.sum(axis=0).clip(1e-9)
        hazards = expected_counts * shrinkage.clip(0) / (exposures + _PRIOR_EXPOSURES)
        contributions = hazards[:, term_idx] * features
        responsibilities = (
            contributions
            / -np.expm1(-np.bincount(doc_idx, contributions.sum(axis=0)))[doc_idx]
        )
        active_discounts = discounts
    return hazards


def _log_likelihood_ratio(n_toxic: np.ndarray, n_docs: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of each term's toxic rate against the background rate."""
    observed = np.stack([n_toxic, n_docs - n_toxic]).clip(1e-9)
    return (observed * np.log(observed / n_docs / (observed[:, :1] / n_docs[0]))).sum(
        axis=0
    )
