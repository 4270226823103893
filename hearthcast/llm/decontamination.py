"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window is fingerprinted by its word k-gram with the minimum hash. Identical windows select the
same k-gram, so joining document and benchmark fingerprints finds every shared window. Each
fingerprint stores its surrounding words, which are used to extend a match to the left and right.
The extension compares words rather than hashes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from hearthcast.llm.batches import (
    NON_ALPHANUMERIC_SPLIT_TABLE,
    TokenizedTexts,
    chunk_slices,
    ngram_hashes,
    splitmix64,
    expand_run_lengths,
)
from hearthcast.llm.keys import document_key, join_broadcast_or_salted
from hearthcast.llm.text import bind_once, split_words
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.sources.storage import stage_to_disk

_FINGERPRINT_SCHEMA = "fingerprint bigint, window int, position int, gram binary, before binary, after binary"

# A bitmap filter drops most document fingerprints before the join. It uses about 1,000 bits per
# benchmark fingerprint, capped at 32 MB. A denser bitmap only adds false positives to the join input.
_BITMAP_WORDS_PER_FINGERPRINT = 16
_MAX_SIEVE_WORDS = 1 << 22


@dataclass(frozen=True)
class Winnowing:
    """Finds every sequence of ``window_words`` words that a document shares with a benchmark item.

    Shorter items match only in full. Text is split into words on ASCII punctuation, space and
    control characters, and A-Z is lowercased. ``gram_words`` is the k-gram size: it trades the
    number of fingerprints against false candidate matches, and never changes the result.

    A benchmark has ``item_id`` and ``text`` columns. Null texts and texts without words match
    nothing, and long texts are not truncated. Hash ties go to the leftmost k-gram. Duplicate items
    count once, and an item with a null id still matches but is omitted from ``item_ids``. A null
    ``doc_id`` is treated as a regular id. Other columns are ignored. An empty benchmark flags no
    documents.
    """

    window_words: int = 10
    gram_words: int = 5

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError(f"sizes must be positive: {self}")

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's overlap with the benchmark, counting duplicate rows once.

        ``spans`` holds the maximal runs of matched words as zero-based ``[start, end)`` ranges.
        They cover ``n_hit`` of the document's ``n_words``, and ``item_ids`` lists the matched items.
        """
        item_fingerprints = stage_to_disk(self._item_marks(benchmark), "item_marks")
        n_fingerprints, windows = item_fingerprints.agg(
            count("*"), collect_set("window")
        ).first()
        fingerprinted_docs = stage_to_disk(
            self._marked(
                docs,
                sorted(windows),
                _build_bitmap_filter(item_fingerprints, n_fingerprints),
            ),
            "marked",
        )

        doc_fingerprints = fingerprinted_docs.select("key", inline("marks"))
        matches = (
            join_broadcast_or_salted(
                doc_fingerprints,
                item_fingerprints,
                n_fingerprints,
                "fingerprint",
                "window",
                "gram",
                spread_by="key",
            )
            .withColumns(self._extension())
            .filter(col("end") - col("start") >= col("window"))
        )
        match_positions = sequence("start", col("end") - 1).alias("shared")
        distinct_positions = sort_array(array_distinct(flatten(collect_set("shared"))))
        return (
            fingerprinted_docs.select("key", "n_words")
            .unionByName(
                matches.select("key", "item_id", match_positions),
                allowMissingColumns=True,
            )
            .groupBy("key")
            .agg(
                F.max("n_words").alias("n_words"),
                distinct_positions.alias("hit_words"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
            .select(
                "key.doc_id",
                "n_words",
                size("hit_words").cast("bigint").alias("n_hit"),
                bind_once(col("hit_words"), _consecutive_ranges).alias("spans"),
                "item_ids",
                "key",
            )
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that have no overlap with the benchmark, preserving duplicates."""
        overlaps = self.overlaps(docs, benchmark)
        contaminated_keys = stage_to_disk(
            overlaps.filter(col("n_hit") > 0).select("key"), "contaminated"
        )
        keyed_docs = docs.select(document_key(), struct("*").alias("row"))
        clean_docs = keyed_docs.join(
            broadcast_if_small(contaminated_keys, contaminated_keys.count()),
            "key",
            "left_anti",
        )
        return clean_docs.select("row.*")

    def _item_marks(self, benchmark: DataFrame) -> DataFrame:
        """Return one row per item fingerprint. A short item is treated as a single, shorter window."""

        def fingerprint_items(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, words in _tokenize_batches(batches):
                window_sizes = np.minimum(words.counts, self.window_words)
                window_masks = {
                    int(n): window_sizes == n for n in np.unique(window_sizes) if n
                }
                fingerprints = self._marks(words, window_masks, sieve=None)
                yield pa.record_batch(
                    {"item_id": chunk["item_id"], "marks": fingerprints}
                )

        id_type = benchmark.schema["item_id"].dataType.simpleString()
        return (
            benchmark.select("item_id", "text")
            .mapInArrow(
                fingerprint_items,
                f"item_id {id_type}, marks array<struct<{_FINGERPRINT_SCHEMA}>>",
            )
            .select("item_id", inline("marks"))
            .withColumnsRenamed({"before": "item_before", "after": "item_after"})
            .drop("position")
            .distinct()
        )

    def _marked(
        self, docs: DataFrame, windows: Sequence[int], sieve: np.ndarray
    ) -> DataFrame:
        """Return every document with its fingerprints that pass the bitmap filter ``sieve``."""
        bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(sieve)

        def fingerprint_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, words in _tokenize_batches(batches):
                fingerprints = self._marks(
                    words, dict.fromkeys(windows, True), bitmap_broadcast.value
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "n_words": words.counts,
                        "marks": fingerprints,
                    }
                )

        keyed_docs = docs.select(document_key(), "text")
        key_type = keyed_docs.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, n_words bigint, marks array<struct<{_FINGERPRINT_SCHEMA}>>"
        return keyed_docs.mapInArrow(fingerprint_documents, schema)

    def _marks(
        self,
        words: TokenizedTexts,
        window_masks: dict[int, np.ndarray | bool],
        sieve: np.ndarray | None,
    ) -> pa.Array:
        """Compute each text's fingerprints. ``window_masks`` selects the texts for each window size."""
        hashes = words.hashes()
        entries_per_window = [np.empty((3, 0), np.int64)]
        for window, text_mask in window_masks.items():
            gram_words = min(self.gram_words, window)
            gram_hashes = ngram_hashes(hashes, gram_words)
            text_idx, position = expand_run_lengths(
                np.maximum(words.counts - window + 1, 0) * text_mask
            )
            starts = words.bounds[text_idx] + position
            min_positions = _sliding_window_argmin(
                gram_hashes, starts, window - gram_words + 1
            )
            fingerprints = (
                splitmix64(gram_hashes[min_positions] + np.uint64(window)) >> 1
            ).astype(np.int64)
            entries = np.stack(
                [min_positions, fingerprints, np.full(len(min_positions), window)]
            )
            entries_per_window.append(
                entries
                if sieve is None
                else entries[:, _might_contain(sieve, fingerprints)]
            )
        entries = np.hstack(entries_per_window)
        gram_start, fingerprint, window = entries[:, entries[0].argsort(kind="stable")]

        text_idx = words.bounds.searchsorted(gram_start, side="right") - 1
        gram_end = gram_start + np.minimum(window, self.gram_words)
        spans = {
            "gram": (gram_start, gram_end),
            "before": (
                np.maximum(gram_end - window, words.bounds[text_idx]),
                gram_start,
            ),
            "after": (
                gram_end,
                np.minimum(gram_start + window, words.bounds[text_idx + 1]),
            ),
        }
        fields = {
            "fingerprint": pa.array(fingerprint),
            "window": pa.array(window, pa.int32()),
            "position": pa.array(gram_start - words.bounds[text_idx], pa.int32()),
        } | {
            name: pa.array(words.phrases(*span), pa.binary())
            for name, span in spans.items()
        }
        structs = pa.StructArray.from_arrays(fields.values(), list(fields))
        return pa.ListArray.from_arrays(
            gram_start.searchsorted(words.bounds).astype(np.int32), structs
        )

    def _extension(self) -> dict[str, Column]:
        """Return the ``start`` and ``end`` of the match extended around a shared k-gram."""
        left = _common_prefix_length(
            reverse(_tokenize_phrase("before")),
            reverse(_tokenize_phrase("item_before")),
        )
        right = _common_prefix_length(
            _tokenize_phrase("after"), _tokenize_phrase("item_after")
        )
        gram_end = col("position") + least("window", lit(self.gram_words))
        return {"start": col("position") - left, "end": gram_end + right}


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice], TokenizedTexts.of(
                batch["text"][row_slice], NON_ALPHANUMERIC_SPLIT_TABLE
            )


def _sliding_window_argmin(
    gram_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the distinct argmin positions of the ``width``-hash windows at ascending ``starts``."""
    if not len(starts):
        return starts
    min_positions = (
        starts + sliding_window_view(gram_hashes, width).argmin(axis=1)[starts]
    )
    return min_positions[np.diff(min_positions, prepend=-1) > 0]


def _build_bitmap_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a size-capped bitmap in which each benchmark fingerprint sets one bit."""
    n_words = min(_BITMAP_WORDS_PER_FINGERPRINT * n_fingerprints + 1, _MAX_SIEVE_WORDS)
    word_idx = (shiftright("fingerprint", 6) % n_words).alias("word_no")
    bits = expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    nonzero_words = item_fingerprints.groupBy(word_idx).agg(bits).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word_no"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return sieve[(fingerprints >> 6) % len(sieve)] >> (fingerprints & 63) & 1 == 1


def _tokenize_phrase(col_name: str) -> Column:
    return split_words(col(col_name).cast("string"))


def _common_prefix_length(first: Column, second: Column) -> Column:
    is_equal = zip_with(first, second, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _consecutive_ranges(numbers: Column) -> Column:
    """Collapse consecutive values in an ascending array into ``[start, end)`` ranges."""
    run_starts = F.filter(numbers, lambda n, i: ~get(numbers, i - 1).eqNullSafe(n - 1))
    run_ends = F.filter(numbers, lambda n, i: ~get(numbers, i + 1).eqNullSafe(n + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
