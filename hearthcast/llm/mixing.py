"""Mix sources to target weights by sampling fixed-length blocks.

The words of each source are concatenated and split into fixed-length blocks. Each output shard
samples its number of slots per source from a multinomial. A source's n-th draw is mapped to a block
by a pseudorandom permutation, so blocks are sampled without replacement within an epoch. Slots are
then joined to blocks on the block index.

Planning uses only word counts. The text is read again only when the mix is written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.llm.batches import splitmix64, expand_run_lengths
from hearthcast.llm.keys import document_key, join_documents, with_cumulative_offset
from hearthcast.llm.text import WHITESPACE, bind_once, split_words
from hearthcast.operators.joins import broadcast_if_small, with_shuffle_hint
from hearthcast.sources.schemas import create_small_df
from hearthcast.sources.storage import stage_to_disk

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Capped because every task that builds a shard holds a few numbers per source in memory.
MAX_SOURCES = 1_000_000

_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``layout`` holds each document's word offset within its source. ``pieces`` assigns document
    slices, of ``n_words`` words starting at ``first_word``, to slots.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's size and ``target``."""
        words_taken = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        doc_usage = self.layout.join(
            with_shuffle_hint(words_taken), "key", "left"
        ).fillna(0, "taken")
        return doc_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return one block per ``shard`` and ``slot``, with ``source``, ``words`` and ``doc_ids``."""
        piece = struct("shard", "slot", "start", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("key").agg(
            collect_list(piece).alias("pieces")
        )

        def slice_pieces(words: Column) -> Column:
            return transform(
                "pieces", lambda p: p.withField("words", _slice_words(p, words))
            )

        pieces_with_words = join_documents(self.docs, pieces_by_doc, "source").select(
            "row.doc_id",
            "row.source",
            inline(bind_once(split_words("row.text"), slice_pieces)),
        )
        sorted_pieces = sort_array(collect_list(struct("start", "doc_id", "words")))
        return pieces_with_words.groupBy("shard", "slot", "source").agg(
            flatten(sorted_pieces.words).alias("words"),
            sorted_pieces.doc_id.alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, one for each epoch in which a document is sampled.

        If an epoch samples only some of a document's blocks, the text is trimmed to their words.
        """
        pieces = sort_array(collect_list(struct("first_word", "n_words"))).alias(
            "pieces"
        )
        is_whole = (F.sum("n_words") == F.max("size")).alias("is_whole")
        doc_epochs = self.pieces.groupBy("key", "epoch").agg(pieces, is_whole)

        def concat_pieces(words: Column) -> Column:
            return concat_ws(
                "", flatten(transform("pieces", lambda p: _slice_words(p, words)))
            )

        words_with_whitespace = regexp_extract_all(
            "row.text", lit(f"[^{WHITESPACE}]+[{WHITESPACE}]*"), 0
        )
        text = when(col("is_whole"), col("row.text")).otherwise(
            bind_once(words_with_whitespace, concat_pieces)
        )
        sampled_docs = join_documents(self.docs, doc_epochs, "source")
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")


@dataclass(frozen=True)
class BlockMixer:
    """Samples ``budget_share`` of a corpus's words, in at most ``max_epochs`` epochs per source.

    A shard has ``shard_blocks`` blocks of ``block_words`` words. Only the last block of a source's
    epoch or quota can be shorter, so each source meets its target word count exactly.

    A null source is treated as a separate source, and a null id like any other id. Null and blank
    texts have size 0 and are never sampled; long texts span multiple blocks. Rows are deduplicated
    by id, source and text. Other columns are passed through by :meth:`MixPlan.documents` and
    otherwise not read. Empty input gives an empty mix. The result depends only on the input rows
    and ``seed``.
    """

    block_words: int = 1024
    shard_blocks: int = 4096
    max_epochs: float = 3.0
    budget_share: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.block_words, self.shard_blocks, self.max_epochs, self.budget_share)
            <= 0
        ):
            raise ValueError(f"sizes and shares must be positive: {self}")

    def mix(self, docs: DataFrame, weights: Weights) -> MixPlan:
        """Build a mix plan for documents with a ``source`` column.

        ``weights`` is either a mapping from source to weight, where missing sources default to 0,
        or a function that takes all sources, in code point order with null last, and returns their
        weights.
        """
        size = F.size(split_words()).cast("bigint").alias("size")
        doc_sizes = stage_to_disk(
            docs.select(document_key("source"), "source", size).distinct(), "sizes"
        )
        names, sizes = _collect_source_sizes(doc_sizes)
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = allocate_capped_shares(
            source_weights, self.max_epochs * sizes, self.budget_share * sizes.sum()
        )

        sources = create_small_df(
            docs.sparkSession,
            zip(names, range(len(names)), sizes.tolist(), targets.tolist()),
            "name string, source_no bigint, source_size bigint, target double",
        )
        join_condition = col("source").eqNullSafe(col("name"))
        indexed_docs = doc_sizes.join(
            broadcast_if_small(sources, len(names)), join_condition
        ).drop("name")
        layout = with_cumulative_offset(
            indexed_docs, "source_no", ["key"], col("size"), "start", self.seed
        )
        layout = stage_to_disk(layout, "layout")
        quotas = np.minimum(np.rint(targets), self.max_epochs * sizes).astype(np.int64)
        return MixPlan(
            docs,
            layout,
            self._pieces(layout, self.slots(docs.sparkSession, sizes, quotas)),
        )

    def slots(
        self, spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray
    ) -> DataFrame:
        """Assign a block to each slot, given per-source ``sizes`` and ``quotas`` in words."""
        block_size = self.block_words
        n_blocks = -(-sizes // block_size)
        n_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        n_draws = n_epochs * n_blocks - (-remainder // block_size)

        def build_shard(shard: int) -> pa.RecordBatch:
            prior_counts, counts = self._drawn_counts(n_draws, shard)
            source, draw_index = expand_run_lengths(counts)
            epoch, index = np.divmod(
                prior_counts[source] + draw_index, n_blocks[source]
            )
            size = sizes[source]
            remaining_words = (
                np.minimum(size, quotas[source] - epoch * size) - index * block_size
            )
            source_keys = splitmix64((source + (self.seed << 32)).astype(np.uint64))
            permutation_keys = splitmix64(source_keys + epoch.astype(np.uint64))
            return pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng([self.seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    "block": permuted(index, size // block_size, permutation_keys),
                    "length": np.minimum(remaining_words, block_size),
                }
            )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                build_shard(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        n_shards = math.ceil(n_draws.sum() / self.shard_blocks)
        n_partitions = max(1, min(n_shards, get_shuffle_partitions(spark)))
        return spark.range(0, n_shards, 1, n_partitions).mapInArrow(
            build_shards, _SLOT_SCHEMA
        )

    def _drawn_counts(
        self, n_draws: np.ndarray, shard: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts drawn by all earlier shards and by this shard.

        The shard range is bisected repeatedly. The first half samples its counts from a multinomial
        over the range's total, and the second half gets the remainder. This keeps the totals exact
        and lets each shard compute its counts independently.
        """
        prior_counts = np.zeros_like(n_draws)
        low = 0
        high = math.ceil(n_draws.sum() / self.shard_blocks)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            drawn = np.zeros_like(n_draws)
            while n_unfilled := (middle - low) * self.shard_blocks - drawn.sum():
                remaining = n_draws - drawn
                drawn += np.minimum(
                    rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                n_draws, high = drawn, middle
            else:
                prior_counts = prior_counts + drawn
                n_draws = n_draws - drawn
                low = middle
        return prior_counts, n_draws

    def _pieces(self, layout: DataFrame, slots: DataFrame) -> DataFrame:
        block_size = self.block_words
        block_ids = expr(
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        doc_blocks = layout.filter(col("size") > 0).withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * block_size - col("start")
        piece_start = greatest(block_start, lit(0))
        piece_end = least(block_start + col("length"), col("size"))
        return (
            doc_blocks.join(with_shuffle_hint(slots), ["source_no", "block"])
            .withColumns(
                {"first_word": piece_start, "n_words": piece_end - piece_start}
            )
            .filter(col("n_words") > 0)
            .select(
                "shard",
                "slot",
                "epoch",
                "key",
                "size",
                "start",
                "first_word",
                "n_words",
            )
        )


def allocate_capped_shares(
    weights: Sequence[float], caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    weights = np.array(weights, float)
    if weights.shape != caps.shape or not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("every source needs one finite weight of at least 0")
    shares = np.zeros(len(caps))
    while weights.any():
        proposed_shares = (total - shares.sum()) * weights / weights.sum()
        exceeds_cap = proposed_shares > caps
        if not exceeds_cap.any():
            return shares + proposed_shares
        shares[exceeds_cap] = caps[exceeds_cap]
        weights[exceeds_cap] = 0
    return shares


def permuted(index: np.ndarray, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``; larger indices are unchanged.

    Uses cycle walking: a Feistel network permutes a power-of-four domain and is reapplied until the
    value is in range.
    """
    result = index.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(index < size)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                keys[pending] + right * np.uint64(_FEISTEL_ROUNDS) + np.uint64(round_no)
            )
            left, right = right, left ^ (round_hash & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending].astype(np.int64) >= size[pending]]
    return result.astype(np.int64)


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    totals.sort(key=lambda row: (row.source is None, row.source))
    return [name for name, _ in totals], np.array(
        [size for _, size in totals], np.int64
    )


def _slice_words(piece: Column, words: Column) -> Column:
    return F.slice(words, (piece.first_word + 1).cast("int"), piece.n_words.cast("int"))
