"""Compute the exact training-set count of each n-gram ending at each token of a corpus.

A join with one row per token would shuffle many times the size of the corpus. Instead, documents
are packed into blocks and the join runs on arrays: each block sends its distinct n-grams with their
local counts, and receives the global totals in the same order.

Tokens and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, xxhash64

from hearthcast.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    chunk_slices,
    splitmix64,
)
from hearthcast.llm.hash_totals import (
    REQUEST_SCHEMA,
    AggregationLevel,
    group_by_partition_id,
    pack,
    collect_totals,
    unpack,
)
from hearthcast.operators.joins import union_all
from hearthcast.sources.storage import stage_to_disk

_START, _END = np.uint64(1), np.uint64(2)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK_SCHEMA = (
    "task int, place int, doc_ids array<bigint>, is_training array<boolean>, "
    "lengths array<bigint>, vocabulary binary, codes binary"
)


@dataclass(frozen=True)
class TokenBlock:
    """A batch of documents with their tokens concatenated: each one's words, then an end token."""

    doc_ids: pa.Array
    is_training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row_idx: int) -> TokenBlock:
        """Deserialise one row of the blocks table."""
        vocabulary = np.frombuffer(rows["vocabulary"][row_idx].as_buffer(), np.uint64)
        return cls(
            rows["doc_ids"][row_idx].values,
            rows["is_training"][row_idx].values.to_numpy(zero_copy_only=False),
            rows["lengths"][row_idx].values.to_numpy(),
            vocabulary[unpack(rows["codes"][row_idx])],
        )

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(values, self.lengths)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag values by one token, using ``fill_value`` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        gram_hashes = self.tokens
        for _ in range(order - 1):
            gram_hashes = splitmix64(self.previous(gram_hashes, _START)) + self.tokens
        return np.unique(gram_hashes, return_inverse=True)


@dataclass(frozen=True)
class CountedBlock:
    """A block with its n-gram indices and their corpus counts, both of shape (orders, tokens)."""

    block: TokenBlock
    gram_nos: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    """Staged blocks and n-gram counts, plus the training document, token and distinct token counts."""

    blocks: DataFrame
    answers: DataFrame
    n_blocks: int
    order: int
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        is_training: Column,
        order: int,
        block_bytes: int,
        max_fan_out: int,
    ) -> CountedCorpus:
        """Count the n-grams of up to ``order`` tokens, in blocks of about ``block_bytes``."""
        training_flag = coalesce(is_training, lit(False)).alias("is_training")
        flagged_docs = docs.select(col("doc_id").cast("bigint"), training_flag, "text")
        packed_blocks = flagged_docs.mapInArrow(
            lambda batches: _build_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        staged_blocks = stage_to_disk(packed_blocks, "blocks")
        agg_exprs = (
            "sum(lengths)",
            "count_if(is_training)",
            "sum(if(is_training, lengths, 0))",
        )
        n_tasks, max_blocks_per_task, n_all_tokens, n_documents, n_tokens = (
            staged_blocks.select(
                "task", "place", inline(arrays_zip("is_training", "lengths"))
            )
            .selectExpr("max(task) + 1", "max(place) + 1", *agg_exprs)
            .fillna(0)
            .first()
        )
        blocks = staged_blocks.withColumn(
            "block", col("task") * max_blocks_per_task + col("place")
        )

        # Choose the reducer count so that each reducer uses about as much memory as a block.
        level = AggregationLevel.first(8 * n_all_tokens // block_bytes + 1, max_fan_out)
        with shuffle_files_freed_early(docs.sparkSession):
            responses = {
                n: level.answers(_build_count_requests(blocks, n, level))
                for n in range(order, 0, -1)
            }
        n_distinct = responses[1].agg(F.sum("n_distinct")).first()[0] or 0
        all_responses = union_all(
            df.withColumn("order", lit(n)) for n, df in responses.items()
        )
        return cls(
            blocks,
            all_responses,
            n_tasks * max_blocks_per_task,
            order,
            n_documents,
            n_tokens,
            n_distinct,
        )

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup each block with its counts and apply ``func`` to produce the output rows."""
        orders = range(1, self.order + 1)

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock.read(blocks, 0)
            gram_indices = np.stack([block.grams(order)[1] for order in orders])
            counts = np.empty_like(gram_indices)
            for order in orders:
                totals = collect_totals(responses.filter(pc.field("order") == order))
                counts[order - 1] = totals[gram_indices[order - 1]]
            return func(CountedBlock(block, gram_indices, counts))

        grouped_blocks = group_by_partition_id(self.blocks, "block", self.n_blocks)
        grouped_responses = group_by_partition_id(self.answers, "asker", self.n_blocks)
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], block_bytes)
    )
    for chunk_idx, chunk in enumerate(chunks):
        words = TokenizedTexts.of(chunk["text"])
        vocabulary, codes = words.encoded()
        list_columns = {
            "doc_ids": chunk["doc_id"],
            "is_training": chunk["is_training"],
            "lengths": pa.array(words.counts + 1),
        }
        yield pa.record_batch(
            {
                "task": np.int32([TaskContext.get().partitionId()]),
                "place": np.int32([chunk_idx]),
                **{
                    name: pa.ListArray.from_arrays([0, len(chunk)], v)
                    for name, v in list_columns.items()
                },
                "vocabulary": [np.append(vocabulary, _END).tobytes()],
                "codes": [pack(np.insert(codes, words.bounds[1:], len(vocabulary)))],
            }
        )


def _build_count_requests(
    blocks: DataFrame, order: int, level: AggregationLevel
) -> DataFrame:
    """Build the reducer requests holding each block's distinct n-grams and their training counts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i in ((batch, i) for batch in batches for i in range(len(batch))):
            block = TokenBlock.read(batch, i)
            gram_hashes, gram_indices = block.grams(order)
            counts = np.bincount(
                gram_indices[block.per_token(block.is_training)],
                minlength=len(gram_hashes),
            )
            yield level.questions(
                batch["block"][i].as_py(), batch["lot"][i].as_py(), gram_hashes, counts
            )

    return blocks.withColumn("lot", xxhash64("block")).mapInArrow(
        build_requests, REQUEST_SCHEMA
    )


@contextmanager
def shuffle_files_freed_early(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files once their result is staged, so only one pass is on disk at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
