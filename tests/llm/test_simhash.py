import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hearthcast.llm.components import connected_components
from hearthcast.llm.simhash import SimHash
from hearthcast.sources.schemas import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_prose,
    split_on_whitespace,
)


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def classes(pairs):
    components = {}
    for a, b in pairs:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (i, generate_prose(i % 3, 600) + f" edit{i}" * (i % 7), "web")
        for i in range(40)
    ]
    return near_duplicates + EDGE_CASE_ROWS


def test_groups_match_brute_force_comparison(spark, rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, _ in rows}
    components = classes(find_near_duplicate_pairs(set(fingerprints.values()), 4))
    actual = SimHash().groups(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and components
    for row in actual:
        fingerprint = fingerprints[row.doc_id]
        member_ids = {
            doc_id
            for doc_id, other in fingerprints.items()
            if other in components.get(fingerprint, [fingerprint])
        }
        assert row.fingerprint % 2**64 == fingerprint
        assert row.component_id == min(member_ids - {None}, default=None)


def test_deduplicate_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    ids = sorted((row.doc_id for row in deduplicated_df.collect()), key=str)
    assert ids == [-5, 900, 903, 904, 905, 906, 908, None]


@pytest.mark.parametrize(("distance", "crowd"), [(4, 1000), (4, 0), (5, 3), (1, 3)])
def test_links_connect_near_duplicates_with_join_and_tiled_strategies(
    spark, distance, crowd
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(150)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(600)
    )
    unsigned = {
        *centres,
        *(rng.choice(centres[:1] * 75 + centres) ^ mask for mask in flip_masks),
    }
    fingerprints = [value - 2**63 for value in unsigned]
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    links = SimHash(max_distance=distance, crowd=crowd, tile_side=16).links(
        fingerprints_df
    )
    assert classes(links.collect()) == classes(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_large_tile_finds_near_duplicates_among_bucket_collisions(spark):
    rng = random.Random(0)
    originals = [rng.getrandbits(42) << 21 | 0x15555 for _ in range(1500)]
    # Flip two bits in each of the other segments so pairs can only match on the skewed segment.
    flipped_bits = (
        rng.sample(range(21, 42), 2) + rng.sample(range(42, 63), 2) for _ in range(300)
    )
    near_duplicates = [
        original ^ sum(1 << bit for bit in bits)
        for original, bits in zip(originals, flipped_bits)
    ]
    fingerprints_df = create_small_df(
        spark, zip(originals + near_duplicates), "fingerprint bigint"
    )
    assert classes(SimHash().links(fingerprints_df).collect()) == classes(
        find_near_duplicate_pairs(originals + near_duplicates, 4)
    )


def test_dense_cluster_produces_far_fewer_links_than_pairs(spark):
    fingerprints = [(1 << a) + (1 << b) for a, b in combinations(range(63), 2)]
    links = (
        SimHash()
        .links(create_small_df(spark, zip(fingerprints), "fingerprint bigint"))
        .collect()
    )
    assert classes(links)[3] == set(fingerprints)
    assert len(links) < len(fingerprints) ** 2 / 100


def test_connected_components_handles_long_chains(spark):
    edges_df = spark.range(3000).selectExpr("id AS a", "id + 2 AS b")
    actual = connected_components(edges_df).collect()
    assert sorted(row.node for row in actual) == list(range(3002))
    assert len({row.component for row in actual}) == 2
    assert all(row.node % 2 == row.component % 2 for row in actual)


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).count() == 0
