"""Executor-side tokenization and hashing of text batches, vectorized with NumPy.

Only ASCII characters act as delimiters or are lowercased, so everything operates on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Peak memory usage is a few dozen times the size of the text chunk being processed.
CHUNK_BYTES = 1 << 20

# Translation tables that lowercase A-Z and map token delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    0x20 if bytes([b]).isspace() else b for b in range(256)
).lower()
NON_ALPHANUMERIC_SPLIT_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
).lower()


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each up to about ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def map_in_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Compute one value per text, chunk by chunk. ``extra_columns`` must align with ``texts``."""
    results = (
        func(*(column[chunk] for column in (texts, *extra_columns)))
        for chunk in chunk_slices(texts)
    )
    return pa.concat_arrays(list(results))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def to_line_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of newline-terminated texts and their offsets, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    buffer = b"\n".join([*filled.to_numpy(zero_copy_only=False), b""])
    return buffer, lengths_to_offsets(pc.binary_length(filled).to_numpy() + 1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(token_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per sliding window of ``n`` consecutive token hashes."""
    n_ngrams = max(len(token_hashes) - n + 1, 0)
    hashes = token_hashes[:n_ngrams]
    for offset in range(1, n):
        hashes = splitmix64(hashes) + token_hashes[offset : offset + n_ngrams]
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch.

    ``spaced`` holds every token followed by one space, and token ``i`` starts at ``offsets[i]``.
    Text ``t`` spans the tokens from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    spaced: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> TokenizedTexts:
        """Lowercase A-Z and tokenize the texts using the given translation table."""
        buffer, text_offsets = to_line_buffer(texts)
        data = np.frombuffer(buffer.translate(split_table), np.uint8)
        in_token = data != 0x20
        is_token_end = np.roll(in_token, 1) & ~in_token
        spaced = data[in_token | is_token_end]
        offsets = np.concatenate([[0], np.flatnonzero(spaced == 0x20) + 1])
        return cls(
            spaced.tobytes(),
            offsets,
            np.flatnonzero(is_token_end).searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the tokens, returning 64-bit vocabulary hashes and token indices."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.spaced)]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        dict_array = tokens.dictionary_encode()
        vocabulary = dict_array.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes, dict_array.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return np.take(*self.encoded())

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined tokens in each half-open range from ``starts`` to ``ends``."""
        byte_starts = self.offsets[starts]
        byte_ends = np.maximum(self.offsets[ends] - 1, byte_starts)
        spaced = self.spaced
        return (
            spaced[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        )
