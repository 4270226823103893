from collections import Counter

import numpy as np
import pytest
from pytest import approx

from hearthcast.llm.mixing import BlockMixer, allocate_capped_shares, permuted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    split_on_whitespace,
)
from tests.support import collect_sorted_tuples

MIXER = BlockMixer(block_words=16, shard_blocks=20)
WEIGHTS = {"hot": 1, "rare": 6, None: 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 120 + ["rare"] * 5 + [None] * 50 + ["unwanted"] * 10
    texts = (
        " ".join(f"{doc_id}:{pos}" for pos in range(doc_id * 7 % 60))
        for doc_id in range(len(sources))
    )
    return documents(spark, zip(range(len(sources)), texts, sources))


@pytest.fixture(scope="module")
def mix(docs):
    return MIXER.mix(docs, WEIGHTS)


def test_sources_meet_targets_without_exceeding_document_caps(mix):
    rows = mix.usage().collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == approx(sum(row.size for row in rows))
    assert targets["rare"] == 3 * sum(row.size for row in rows if row.source == "rare")
    assert (targets[None], targets["unwanted"]) == approx((3 * targets["hot"], 0))
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == round(target)
    for row in rows:
        epochs = row.target / row.source_size
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size


def test_block_and_document_word_counts_match_usage(mix, docs):
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixed_df.collect() for word in row.text.split()
    )
    assert mixed_df.dtypes == docs.dtypes
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(WEIGHTS)


def test_mix_depends_on_seed_but_not_on_partitioning(mix, docs):
    usage = collect_sorted_tuples(mix.usage())
    assert (
        collect_sorted_tuples(MIXER.mix(docs.repartition(7), WEIGHTS).usage()) == usage
    )
    assert (
        collect_sorted_tuples(BlockMixer(16, 20, seed=1).mix(docs, WEIGHTS).usage())
        != usage
    )


def test_source_counts_per_shard_vary_around_weights(spark):
    sizes = np.array([5000, 15_000])
    slots = BlockMixer(1, 100).slots(spark, sizes, sizes).toPandas()
    counts = slots.groupby("shard").source_no.sum()
    assert (len(counts), counts.mean()) == (200, 75)
    assert 3 < counts.std() < 9
    assert not slots.duplicated(["source_no", "block"]).any()


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_indices_are_permuted_within_their_range(size):
    index = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permuted(index, sizes, np.full(size + 1, k, np.uint64)) for k in (1, 1 << 40)
    )
    assert sorted(first) == list(index) and first[-1] == size
    assert size < 16 or (first == second).mean() < 0.3


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert list(
        allocate_capped_shares([1, 2, 3], np.array([100, 30, 10]), 60)
    ) == approx([20, 30, 10])
    assert list(allocate_capped_shares([1, 1], np.array([5, 0]), 60)) == [5, 0]
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_shares([-1], np.array([5]), 1)


def test_edge_case_rows_are_mixed_without_truncation(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = BlockMixer(budget_share=5).mix(docs, lambda sources: [1] * len(sources))
    sizes = {
        doc_id: len(split_on_whitespace(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    }
    assert {
        doc_id: row.taken / 3 for doc_id, row in collect_by_doc_id(mix.usage()).items()
    } == sizes
    row_counts = Counter(row[:3] for row in mix.documents().collect())
    assert row_counts == {row: 3 for row in EDGE_CASE_ROWS if sizes[row[0]]}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = MIXER.mix(documents(spark, rows), WEIGHTS)
    assert [row.taken for row in mix.usage().collect()] == [0] * len(rows)
    assert mix.documents().count() == mix.blocks().count() == 0
