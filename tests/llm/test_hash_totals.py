from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hearthcast.llm import hash_totals
from hearthcast.llm.hash_totals import REQUEST_SCHEMA, AggregationLevel, collect_totals


@pytest.mark.parametrize("max_fan_out", [100, 3])
def test_each_requester_receives_global_totals_at_any_fan_out(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(hash_totals, "_MAX_TASKS", 1)
    rng = np.random.default_rng(0)
    rare_hashes = rng.integers(0, 2**64, 2000, np.uint64)
    common_hashes = np.uint64([0, 2**64 - 1])
    hash_arrays = [
        np.union1d(rng.choice(rare_hashes, 10 * i), common_hashes) for i in range(20)
    ]
    count_arrays = [
        rng.choice([0, 1, 300, 2**40], len(hashes)) for hashes in hash_arrays
    ]
    expected = Counter()
    for hashes, local_counts in zip(hash_arrays, count_arrays):
        expected.update(dict(zip(hashes.tolist(), local_counts.tolist())))

    level = AggregationLevel.first(20, max_fan_out)
    request_batches = [
        level.questions(i, -i, *arrays)
        for i, arrays in enumerate(zip(hash_arrays, count_arrays))
    ]
    responses = level.answers(
        spark.createDataFrame(pa.Table.from_batches(request_batches), REQUEST_SCHEMA)
    ).toArrow()
    assert max(map(len, request_batches)) <= max_fan_out
    assert pc.sum(responses["n_distinct"]).as_py() == len(+expected)
    for i, hashes in enumerate(hash_arrays):
        totals = collect_totals(responses.filter(pc.field("asker") == i))
        assert totals.tolist() == [
            expected[hash_value] for hash_value in hashes.tolist()
        ]


def test_request_count_stays_bounded_with_millions_of_buckets():
    hashes = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64)
    )
    level = AggregationLevel.first(16_000_000, 8192)
    requests = level.questions(0, 2**62, hashes, np.ones(len(hashes), int))
    assert (
        len(requests) == 4000
        and pc.max(requests["hub"]).as_py() < level.n_hubs == 16_000_000
    )
