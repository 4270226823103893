from collections import Counter

import pytest
from pyspark.sql.functions import col

from hearthcast.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from hearthcast.sources.schemas import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, has_no_python_udfs
from tests.support import collect_sorted_tuples


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    keys = [
        *range(-50, 200),
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        2**32,
        *(7**n for n in range(23)),
    ]
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys_df = create_small_df(spark, zip(keys), "key bigint")
    actual = keys_df.select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    ).collect()
    assert all(
        shards == [reference_jump_hash(key, n) for n in shard_counts]
        for key, *shards in actual
    )


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = find_moved_rows(spark.range(20_000), 40, 50, key="id").collect()
    assert len(moved_rows) == pytest.approx(4000, rel=0.05)
    assert {row.grown_shard for row in moved_rows} == set(range(40, 50))


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_edge_case_rows_get_unique_slots_regardless_of_input_order(spark, key):
    docs = documents(spark, EDGE_CASE_ROWS + [(i, "same", "web") for i in range(300)])
    sharded_df = assign_shards(docs, 3, key)
    rows = sharded_df.collect()
    shard_sizes = Counter(row.shard for row in rows)
    contiguous_slots = [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == contiguous_slots
    assert len({(row[key], row.shard) for row in rows}) == len(
        {row[key] for row in rows}
    )
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs.drop("shard", "slot"))
    assert collect_sorted_tuples(
        assign_shards(docs.repartition(5), 3, key)
    ) == collect_sorted_tuples(sharded_df)
    assert has_no_python_udfs(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    with pytest.raises(ValueError, match="positive"):
        assign_shards(documents(spark, []), 0)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(spark.range(100), f"{tmp_path}/out", 4, key="id")
    rows = spark.read.parquet(f"{tmp_path}/out/shard=2").collect()
    assert {row.id for row in rows} == {
        n for n in range(100) if reference_jump_hash(n, 4) == 2
    }
    assert [row.slot for row in rows] == list(range(len(rows)))
