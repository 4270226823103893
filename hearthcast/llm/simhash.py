"""Near-duplicate detection with SimHash, using deletion-variant signatures to find candidates.

If two fingerprints differ in at most ``d`` bits, one of their ``d // 2 + 1`` segments differs in
at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. The
wildcard is encoded as zero, so variants that mask a zero bit equal the segment itself. Joining the
variants to the plain segments finds all candidate pairs, which are verified by Hamming distance.

Fingerprints are deduplicated before the search. Hot signatures, shared by many fingerprints, are
verified in tiles of bounded size. Each tile compares only fingerprints that also match on
additional bits, and emits a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.llm.batches import TokenizedTexts, map_in_chunks, expand_run_lengths
from hearthcast.llm.components import connected_components
from hearthcast.llm.keys import document_key, join_documents, join_salted
from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.sources.storage import stage_to_disk

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

# Number of fingerprints in a tile that are compared with their candidates at a time.
_STRIP_SIZE = 64


@dataclass(frozen=True)
class SimHash:
    """Links texts whose 64-bit fingerprints are within Hamming distance ``max_distance``.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and hashed by XXH64 with
    ``seed``. A segment shared by more than ``crowd`` fingerprints is verified in tiles of about
    ``tile_side`` by ``tile_side``. These two settings affect the query plan, but never the result.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null
    texts and texts without words have fingerprint 0 and are linked like any other. A tied vote
    sets the bit to 0. Only ``doc_id`` and ``text`` are read. Empty input produces empty output.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    crowd: int = 32
    tile_side: int = 16_384

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_side) < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                f"sizes must be positive, and the distance from 0 to 63: {self}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the SimHash as a long: the bitwise majority vote of the text's shingle hashes."""

        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return map_in_chunks(self._fingerprints, texts)

        return simhash(text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

        ``component_id`` is the minimum id in the connected component, or null if all are null.
        """
        fingerprints = self._stored_fingerprints(docs)
        components = self._components(fingerprints)
        min_ids = components.groupBy("component").agg(
            F.min("first.key.doc_id").alias("component_id")
        )
        component_ids = components.join(with_shuffle_hint(min_ids), "component").select(
            "fingerprint", "component_id"
        )
        grouped = join_salted(
            fingerprints, component_ids, "fingerprint", spread_by="key"
        )
        return grouped.select("key.doc_id", "fingerprint", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the minimum id, with all its columns."""
        fingerprints = self._stored_fingerprints(docs)
        representatives = (
            self._components(fingerprints)
            .groupBy("component")
            .agg(F.min("first").alias("f"))
        )
        return join_documents(docs, representatives.select("f.key")).select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` between distinct fingerprints.

        The edges form the same connected components as the full set of near-duplicate pairs.
        """
        segments = self._signatures(fingerprints, wildcards=False)
        variants = self._signatures(fingerprints, wildcards=True)
        bucket_sizes = segments.groupBy("signature").count()
        hot_keys = stage_to_disk(
            bucket_sizes.filter(col("count") > self.crowd).select("signature"),
            "crowded",
        )

        distance = bit_count(col("a").bitwiseXOR(col("b")))
        small_buckets = segments.join(hot_keys, "signature", "left_anti").toDF(
            "signature", "b"
        )
        pairs = variants.toDF("signature", "a").join(
            with_shuffle_hint(small_buckets), "signature"
        )
        pairs = pairs.filter(distance.between(1, self.max_distance)).select("a", "b")

        left = self._tile_sides(variants.join(hot_keys, "signature", "left_semi"), "a")
        right = self._tile_sides(segments.join(hot_keys, "signature", "left_semi"), "b")
        n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
        tiles = left.join(with_shuffle_hint(right), "signature")
        tiles = tiles.repartition(n_partitions, "signature", "a_no", "b_no").select(
            "a", "b"
        )
        return pairs.unionByName(
            tiles.mapInArrow(self._tile_links, "a bigint, b bigint")
        )

    def _stored_fingerprints(self, docs: DataFrame) -> DataFrame:
        fingerprint = self.fingerprint(col("text")).alias("fingerprint")
        return stage_to_disk(docs.select(document_key(), fingerprint), "fingerprints")

    def _components(self, fingerprints: DataFrame) -> DataFrame:
        """Return the ``component`` and ``first`` document of each distinct fingerprint."""
        nulls_last = struct(col("key.doc_id").isNull().alias("is_null"), "key")
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first")
        )
        distinct = stage_to_disk(distinct, "distinct_fingerprints")
        labels = connected_components(self.links(distinct)).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = distinct.join(with_shuffle_hint(labels), "fingerprint", "left")
        return labelled.withColumn("component", coalesce("component", "fingerprint"))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        n_shingles = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        text_idx, position = expand_run_lengths(n_shingles)
        start = words.bounds[text_idx] + position
        end = np.minimum(start + self.shingle_words, words.bounds[text_idx + 1])
        digests = map(
            xxhash.xxh64_intdigest, words.phrases(start, end), repeat(self.seed)
        )
        hash_bytes = (
            np.fromiter(digests, "<u8", len(start)).view(np.uint8).reshape(-1, 8)
        )
        histograms = (
            np.bincount(256 * text_idx + b, minlength=256 * len(texts))
            for b in hash_bytes.T
        )
        bit_counts = np.hstack(
            [hist.reshape(-1, 256) @ _BYTE_TO_BITS for hist in histograms]
        )
        bits = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        )
        return pa.array(bits.view("<i8").ravel())

    def _signatures(self, fingerprints: DataFrame, wildcards: bool) -> DataFrame:
        """Emit one signature per segment, with all bits outside the segment masked to zero.

        With ``wildcards``, also emit one variant per set bit, with that bit cleared.
        """
        n_segments = self.max_distance // 2 + 1
        masks = []
        for low, high in pairwise(64 * i // n_segments for i in range(n_segments + 1)):
            segment = (1 << high) - (1 << low)
            wildcard_bits = [0, *(1 << bit for bit in range(low, high) if wildcards)]
            masks += [(segment ^ bit, bit) for bit in wildcard_bits]
        signature_masks, wildcard_bits = (
            lit(column.tolist()).cast("array<bigint>")
            for column in np.array(masks, np.uint64).view(np.int64).T
        )
        fingerprint = col("fingerprint")
        exploded_masks = inline(arrays_zip(signature_masks, wildcard_bits)).alias(
            "shown", "hidden"
        )
        return (
            fingerprints.select(fingerprint, exploded_masks)
            .filter(fingerprint.bitwiseAND(col("hidden")) == col("hidden"))
            .select(
                fingerprint.bitwiseAND(col("shown")).alias("signature"), fingerprint
            )
        )

    def _tile_sides(self, signatures: DataFrame, output_col: str) -> DataFrame:
        """Hash-partition each signature's fingerprints into arrays of about ``tile_side``."""
        n_sides = ceil(count("*") / self.tile_side).alias("n_sides")
        with_counts = signatures.join(
            signatures.groupBy("signature").agg(n_sides), "signature"
        )
        side_idx = pmod(xxhash64("fingerprint"), col("n_sides")).alias(
            f"{output_col}_no"
        )
        return with_counts.groupBy("signature", side_idx).agg(
            collect_list("fingerprint").alias(output_col)
        )

    def _tile_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(batch["a"], batch["b"]):
                left, right = (side.values.to_numpy() for side in tile)
                nodes, node_idx = np.unique(
                    np.concatenate([left, right]), return_inverse=True
                )
                root_idx = np.arange(len(nodes))
                for a, b in self._near_pairs(
                    nodes.view(np.uint64), *np.split(node_idx, [len(left)])
                ):
                    root_idx = _union_components(root_idx, a, b)
                roots = nodes[root_idx]
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )

    def _near_pairs(
        self, nodes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield near-duplicate pairs between two arrays of indices into ``nodes``, in chunks.

        The bits are split into ``max_distance + 1`` interleaved bands, so by the pigeonhole
        principle a near-duplicate pair matches on at least one band. Both sides are sorted by each
        band in turn, and a left chunk is compared only with right candidates in its key range.
        """
        n_bands = self.max_distance + 1
        for first_bit in range(n_bands):
            band_keys = nodes & np.uint64(
                sum(1 << bit for bit in range(first_bit, 64, n_bands))
            )
            left, right = (side[band_keys[side].argsort()] for side in (left, right))
            find_index = band_keys[right].searchsorted
            for chunk in np.split(left, range(_STRIP_SIZE, len(left), _STRIP_SIZE)):
                candidates = right[
                    find_index(band_keys[chunk[0]]) : find_index(
                        band_keys[chunk[-1]], "right"
                    )
                ]
                distance = np.bitwise_count(nodes[chunk, None] ^ nodes[candidates])
                chunk_idx, candidate_idx = np.nonzero(distance <= self.max_distance)
                yield chunk[chunk_idx], candidates[candidate_idx]


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to a tile's union-find forest and return each node's minimum connected node."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root
