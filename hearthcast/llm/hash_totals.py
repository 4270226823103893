"""Sum the counts of 64-bit hashes across many lists, and return the global totals to each list.

Each sorted list is range-partitioned by hash. Every slice is shuffled as one request row from its
requester (``asker``) to the reducer (``hub``) for that range, which sums the counts and responds in
the same order. A hash takes one entry per list, however frequent it is.

The numbers of lists and reducers both grow with the data, so the number of shuffled rows would grow
quadratically. The fan-out per list is therefore capped. If that gives too few reducers, the lists
are split into groups, each with its own intermediate reducers. An intermediate reducer merges its
slices into one list, requests totals from the reducers of narrower ranges, and relays their
responses. The totals do not depend on the number of levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.sources.storage import stage_to_disk

REQUEST_SCHEMA = "hub int, asker int, hashes binary, counts binary"
_RESPONSE_SCHEMA = "hub int, asker int, totals binary, n_distinct bigint"
_MERGED_REQUEST_SCHEMA = "hub int, askers array<int>, lengths array<bigint>, places binary, hashes binary, counts binary"

# Use one task per group, capped at the larger of this and the session's shuffle partition count.
_MAX_TASKS = 8192


@dataclass(frozen=True)
class AggregationLevel:
    """One aggregation level: ``n_hubs`` reducers, in groups that each cover all ``n_ranges`` ranges."""

    n_hubs: int
    n_ranges: int
    fan_out: int

    @classmethod
    def first(cls, min_reducers: int, max_fan_out: int) -> AggregationLevel:
        """Return the first level of the shallowest plan with at most ``max_fan_out`` slices per list."""
        n_levels = next(n for n in count(1) if max_fan_out**n >= min_reducers)
        fan_out = next(n for n in count(1) if n**n_levels >= min_reducers)
        return cls(fan_out**n_levels, fan_out, fan_out)

    def questions(
        self, asker: int, group_key: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Split sorted, distinct hashes into requests. ``group_key`` selects the reducer group."""
        range_idx = ((hashes >> 32) * np.uint64(self.n_ranges) >> 32).astype(np.int32)
        range_starts = np.flatnonzero(np.diff(range_idx, prepend=-1))
        return pa.record_batch(
            {
                "hub": group_key * self.n_ranges % self.n_hubs
                + range_idx[range_starts],
                "asker": np.full(len(range_starts), asker, np.int32),
                "hashes": [
                    hash_slice.tobytes()
                    for hash_slice in np.split(hashes, range_starts[1:])
                ],
                "counts": [
                    pack(count_slice)
                    for count_slice in np.split(counts, range_starts[1:])
                ],
            }
        )

    def answers(self, questions: DataFrame) -> DataFrame:
        """Return one response row per request, staged to disk.

        The ``n_distinct`` column sums to the number of hashes with a nonzero total.
        """
        grouped_requests = group_by_partition_id(questions, "hub", self.n_hubs)
        if self.n_ranges == self.n_hubs:
            return stage_to_disk(
                grouped_requests.applyInArrow(_answer_requests, _RESPONSE_SCHEMA),
                "hash_totals",
            )
        next_level = replace(self, n_ranges=self.n_ranges * self.fan_out)

        def forward_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for hub, hashes, counts in zip(
                    batch["hub"].to_pylist(), *batch.columns[1:]
                ):
                    yield next_level.questions(
                        hub,
                        hub // self.n_ranges,
                        _decode_hashes(hashes),
                        unpack(counts),
                    )

        merged_requests = stage_to_disk(
            grouped_requests.applyInArrow(_merge_requests, _MERGED_REQUEST_SCHEMA),
            "hash_pools",
        )
        next_requests = merged_requests.select("hub", "hashes", "counts").mapInArrow(
            forward_requests, REQUEST_SCHEMA
        )
        responses = group_by_partition_id(
            next_level.answers(next_requests), "asker", self.n_hubs
        )
        pending_requests = group_by_partition_id(
            merged_requests.drop("hashes", "counts"), "hub", self.n_hubs
        )
        return stage_to_disk(
            pending_requests.cogroup(responses).applyInArrow(
                _relay_responses, _RESPONSE_SCHEMA
            ),
            "hash_totals",
        )


def collect_totals(answers: pa.Table) -> np.ndarray:
    """Concatenate all responses for one list into its totals, in the original hash order."""
    return np.concatenate(list(map(unpack, answers.sort_by("hub")["totals"])))


def group_by_partition_id(rows: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Partition and group by a zero-based id, avoiding the task skew of hash partitioning."""
    n_tasks = min(n_groups, max(get_shuffle_partitions(rows.sparkSession), _MAX_TASKS))
    return rows.repartitionById(max(n_tasks, 1), id_col).groupBy(id_col)


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers in their narrowest dtype, prefixed with a byte for its width."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max()))
    return zstandard.compress(bytes([downcast.itemsize]) + downcast.tobytes(), level=1)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decode the integers encoded by :func:`pack`."""
    data = zstandard.decompress(packed.as_py())
    return np.frombuffer(data, f"u{data[0]}", offset=1)


def _decode_hashes(hashes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(hashes.as_buffer(), np.uint64)


def _sum_by_hash(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return a reducer's distinct hashes, their totals, the inverse indices and the slice lengths."""
    hash_slices = list(map(_decode_hashes, questions["hashes"]))
    hashes, inverse = np.unique(np.concatenate(hash_slices), return_inverse=True)
    counts = np.concatenate(list(map(unpack, questions["counts"])))
    return (
        hashes,
        np.bincount(inverse, counts).astype(np.int64),
        inverse,
        list(map(len, hash_slices)),
    )


def _answer_requests(questions: pa.Table) -> pa.Table:
    _, totals, inverse, lengths = _sum_by_hash(questions)
    hub = questions["hub"][0]
    askers = questions["asker"]
    return _build_responses(
        hub, askers, lengths, totals[inverse], np.count_nonzero(totals)
    )


def _merge_requests(questions: pa.Table) -> pa.Table:
    hashes, totals, inverse, lengths = _sum_by_hash(questions)
    return pa.table(
        {
            "hub": questions["hub"][:1],
            "askers": [questions["asker"].to_numpy()],
            "lengths": [lengths],
            "places": [pack(inverse)],
            "hashes": [hashes.tobytes()],
            "counts": [pack(totals)],
        }
    )


def _relay_responses(pool: pa.Table, answers: pa.Table) -> pa.Table:
    totals = collect_totals(answers)[unpack(pool["places"][0])]
    askers = pool["askers"][0].values
    lengths = pool["lengths"][0].as_py()
    return _build_responses(
        pool["hub"][0], askers, lengths, totals, answers["n_distinct"].to_numpy().sum()
    )


def _build_responses(
    hub: pa.Scalar,
    askers: pa.Array,
    lengths: list[int],
    totals: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    """Split the totals into one response per request. Only the first row carries ``n_distinct``."""
    return pa.table(
        {
            "hub": pa.repeat(hub, len(askers)),
            "asker": askers,
            "totals": list(map(pack, np.split(totals, np.cumsum(lengths)[:-1]))),
            "n_distinct": [n_distinct] + [0] * (len(askers) - 1),
        }
    )
