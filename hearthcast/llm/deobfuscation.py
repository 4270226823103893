"""Normalise leetspeak, inserted separators and repeated characters by noisy-channel decoding.

Each character has a set of candidates, each with a cost: keep it, substitute a letter it resembles,
or drop it. A character language model trained on the corpus scores the resulting words, and the
Viterbi algorithm finds the minimum-cost path through this lattice. Paths converge a few characters
after an ambiguous position, so only those segments are decoded, vectorised across the batch.

Costs are negative natural log probabilities. Only ASCII characters are modified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hearthcast.llm.batches import (
    to_line_buffer,
    map_in_chunks,
    chunk_slices,
    expand_run_lengths,
)

# Maps each leetspeak character to the letters it may represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}

_LEET_COST = 2.5
_SPELLED_OUT_GAP_COST = 1.0
_STRAY_PUNCTUATION_COST = 5.0
_DOUBLED_CHAR_COST = 5.0
_ELONGATION_COST = 0.3

# The model predicts one of 32 symbols from the previous three in the word. Symbol 0 is a word
# boundary, 1 to 26 are the letters, 27 is any digit, and the rest represent non-ASCII bytes.
_BITS_PER_SYMBOL = 5
_CONTEXT_LENGTH = 3
_NGRAM_TABLE_SIZE = 1 << _BITS_PER_SYMBOL * (_CONTEXT_LENGTH + 1)
_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[list(ascii_letters.encode())] = np.arange(52) % 26 + 1
_BYTE_TO_SYMBOL[list(b"0123456789")] = 27
_BYTE_TO_SYMBOL[0x80:] = np.where(np.arange(128) < 64, 28 + np.arange(128) % 3, 31)

# Longer ambiguous runs are split into segments of this length and decoded independently.
_MAX_SEGMENT_LENGTH = 64

# Candidates for each byte: keep, drop, then its leetspeak substitutions, padded with zeros.
_KEEP, _DROP = 0, 1
_DECODING_CANDIDATES = np.array(
    [[b, b, *LEETSPEAK.get(chr(b), "").encode().ljust(5, b"\0")] for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Deobfuscator:
    """A character language model, stored as a 4 MB table of costs by context and symbol."""

    gram_costs: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame) -> Deobfuscator:
        """Fit a character 4-gram model on all texts, with Witten-Bell smoothing."""
        partial_counts = docs.select("text").mapInArrow(
            _count_ngrams, "gram bigint, n bigint"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.bincount(
            totals["gram"].to_numpy(), totals["n"].to_numpy(), _NGRAM_TABLE_SIZE
        )
        counts = counts.reshape([1 << _BITS_PER_SYMBOL] * (_CONTEXT_LENGTH + 1))
        probs = 0.5**_BITS_PER_SYMBOL
        for n_summed_axes in reversed(range(_CONTEXT_LENGTH + 1)):
            marginal_counts = counts.sum(axis=tuple(range(n_summed_axes)))
            n_distinct = np.count_nonzero(marginal_counts, axis=-1, keepdims=True).clip(
                1
            )
            probs = (marginal_counts + n_distinct * probs) / (
                marginal_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        costs = -np.log(probs.ravel().clip(1e-6)).astype(np.float32)
        costs[0] = 0
        return cls(docs.sparkSession.sparkContext.broadcast(costs))

    def restore(self, text: Column) -> Column:
        """Return the most likely deobfuscated text. Null becomes an empty string.

        Spaces are removed only between single characters, as in ``w o r d``.
        """

        @arrow_udf("binary")
        def deobfuscate(texts: pa.Array) -> pa.Array:
            return map_in_chunks(
                lambda chunk: _deobfuscate_texts(chunk, self.gram_costs.value), texts
            )

        return deobfuscate(text).cast("string")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NGRAM_TABLE_SIZE, np.int64)
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            symbols = _translate_bytes(
                to_line_buffer(batch["text"][row_slice])[0], _BYTE_TO_SYMBOL
            )
            counts += np.bincount(
                _encode_contexts(symbols) << _BITS_PER_SYMBOL | symbols,
                minlength=_NGRAM_TABLE_SIZE,
            )
    observed_grams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_grams, "n": counts[observed_grams]})


def _translate_bytes(lines: bytes, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(lines.translate(table.tobytes()), table.dtype)


def _char_mask(lines: bytes, characters: str) -> np.ndarray:
    return _translate_bytes(lines, np.isin(np.arange(256), list(characters.encode())))


def _shift_right(values: np.ndarray) -> np.ndarray:
    return np.roll(values, 1)


def _shift_left(values: np.ndarray) -> np.ndarray:
    return np.roll(values, -1)


def _encode_contexts(symbols: np.ndarray) -> np.ndarray:
    """Bit-pack the symbols preceding each position in its word into one integer."""
    contexts = _shift_right(symbols).astype(np.int32)
    for _ in range(_CONTEXT_LENGTH - 1):
        contexts = _shift_right(
            (contexts << _BITS_PER_SYMBOL | symbols) * (symbols > 0)
        )
    return contexts


def _get_edit_options(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, whether it can be replaced by a letter and the cost of dropping it."""
    symbols = _translate_bytes(lines, _BYTE_TO_SYMBOL)
    in_word = symbols > 0
    is_letter = in_word & (symbols != 27)
    is_leet = _char_mask(lines, "".join(LEETSPEAK).replace("*", ""))

    boundary_before = ~_shift_right(in_word)
    boundary_after = ~_shift_left(in_word)
    is_isolated_lead_byte = (
        boundary_before & (symbols == 31) & _shift_left(boundary_after)
    )
    is_isolated = (
        boundary_before & (in_word | is_leet) & boundary_after
        | is_isolated_lead_byte
        | _shift_right(is_isolated_lead_byte)
    )
    is_gap = (
        _char_mask(lines, " .-_*")
        & _shift_right(is_isolated)
        & _shift_left(is_isolated)
    )
    is_between_letters = _shift_right(is_letter) & _shift_left(is_letter)

    # Digits and punctuation are decoded as letters only if their run is adjacent to a real letter.
    leet_or_gap_idx = np.flatnonzero(is_leet | is_gap)
    run_id = np.cumsum(np.diff(leet_or_gap_idx, prepend=-2) > 1)
    run_touches_letter = np.zeros(len(lines), bool)
    run_touches_letter[leet_or_gap_idx] = (
        np.bincount(
            run_id, is_letter[leet_or_gap_idx - 1] | is_letter[leet_or_gap_idx + 1]
        )[run_id]
        > 0
    )
    can_substitute = (
        is_leet & run_touches_letter | _char_mask(lines, "*") & is_between_letters
    )

    lowercased = np.frombuffer(lines.lower(), np.uint8)
    is_repeat = (lowercased == _shift_right(lowercased)) & (
        _char_mask(lines, ascii_letters) | can_substitute
    )
    drop_cost = np.full(len(lines), np.inf, np.float32)
    drop_cost[_char_mask(lines, ".-_*") & is_between_letters] = _STRAY_PUNCTUATION_COST
    drop_cost[is_gap & run_touches_letter] = _SPELLED_OUT_GAP_COST
    drop_cost[is_repeat] = _DOUBLED_CHAR_COST
    drop_cost[is_repeat & (_shift_right(is_repeat) | _shift_left(is_repeat))] = (
        _ELONGATION_COST
    )
    return can_substitute, drop_cost


def _deobfuscate_texts(texts: pa.Array, gram_costs: np.ndarray) -> pa.Array:
    lines, bounds = to_line_buffer(texts)
    data = np.frombuffer(lines, np.uint8).copy()
    symbols = _translate_bytes(lines, _BYTE_TO_SYMBOL)
    can_substitute, drop_cost = _get_edit_options(lines)

    # An edit affects the context of the next few symbols, up to an unambiguous word boundary.
    is_editable = can_substitute | (drop_cost < np.inf)
    is_affected = _shift_right(is_editable)
    for _ in range(_CONTEXT_LENGTH - 1):
        is_affected = _shift_right(is_editable | is_affected & (symbols > 0))
    positions = np.flatnonzero(is_editable | is_affected)
    run_lengths = np.diff(
        np.flatnonzero(~is_affected[positions]), append=len(positions)
    )
    starts = np.flatnonzero(
        expand_run_lengths(run_lengths)[1] % _MAX_SEGMENT_LENGTH == 0
    )

    candidates = _DECODING_CANDIDATES[data[positions]]
    costs = np.where(
        (candidates > 0) & can_substitute[positions, None],
        np.float32(_LEET_COST),
        np.inf,
    )
    costs[:, _KEEP], costs[:, _DROP] = 0, drop_cost[positions]
    best_path = _viterbi(
        _BYTE_TO_SYMBOL[candidates],
        costs,
        starts,
        _encode_contexts(symbols)[positions[starts]],
        gram_costs,
    )

    data[positions] = candidates[np.arange(len(positions)), best_path]
    dropped_positions = np.sort(
        np.concatenate([positions[best_path == _DROP], bounds[1:] - 1])
    )
    offsets = (bounds - dropped_positions.searchsorted(bounds)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.delete(data, dropped_positions)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    context: np.ndarray,
    gram_costs: np.ndarray,
) -> np.ndarray:
    """Return the candidate index at each position on its segment's minimum-cost path.

    ``symbols`` and ``costs`` have shape (positions, candidates). ``starts`` and ``context`` give
    each segment's first position and initial context. When several paths reach the same context,
    only the cheapest is kept.
    """
    ends = np.append(starts[1:], len(costs))
    segment = np.arange(len(starts))
    position = starts
    path_cost = np.zeros(len(starts))
    active = segment
    backpointers = []
    while len(active):
        path_idx, candidate = np.nonzero(costs[position[active]] < np.inf)
        parent = active[path_idx]
        segment = segment[parent]
        position = position[parent]
        context = context[parent]
        symbol = symbols[position, candidate]
        emits = candidate != _DROP
        gram = context << _BITS_PER_SYMBOL | symbol
        path_cost = (
            path_cost[parent] + costs[position, candidate] + gram_costs[gram] * emits
        )
        context = np.where(
            emits,
            gram % (_NGRAM_TABLE_SIZE >> _BITS_PER_SYMBOL) * (symbol > 0),
            context,
        )

        is_last = position + 1 == ends[segment]
        state = segment * _NGRAM_TABLE_SIZE + context * ~is_last
        order = np.lexsort((path_cost, state))
        survivors = order[np.diff(state[order], prepend=-1) > 0]
        backpointers.append(
            (
                parent[survivors],
                position[survivors],
                candidate[survivors],
                is_last[survivors],
            )
        )
        segment = segment[survivors]
        context = context[survivors]
        path_cost = path_cost[survivors]
        position = position[survivors] + 1
        active = np.flatnonzero(~is_last[survivors])

    best_path = np.empty(len(costs), np.intp)
    backtrack_idx = active
    for parent, position, candidate, is_last in reversed(backpointers):
        backtrack_idx = np.append(backtrack_idx, np.flatnonzero(is_last))
        best_path[position[backtrack_idx]] = candidate[backtrack_idx]
        backtrack_idx = parent[backtrack_idx]
    return best_path
