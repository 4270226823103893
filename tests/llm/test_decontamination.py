import random

import pytest

from hearthcast.llm import decontamination, keys
from hearthcast.llm.decontamination import Winnowing
from hearthcast.sources.schemas import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    tokenize_words,
    generate_prose,
)
from tests.support import collect_sorted_tuples


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def reference_overlap(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        n = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(("gram_words", "sieve_words"), [(5, 1 << 22), (2, 1)])
def test_overlaps_match_brute_force_reference(
    spark, monkeypatch, gram_words, sieve_words
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_WORDS", sieve_words)
    rng = random.Random(1)

    # A vocabulary of two or three words produces many repeats, hash ties and near matches.
    def generate_text(n_words, vocabulary=("a", "B,")):
        return " ".join(rng.choices(vocabulary, k=n_words))

    items = [(n, generate_text(n)) for n in (7, 8, 9, 10, 11, 25)]
    items += [(n, generate_text(n, "xyz")) for n in (3, 4)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "one"),
        (32, "one"),
        (None, generate_prose(908)[:200]),
    ]
    items += [
        (33, generate_prose(905, 60_000)[-150:]),
        (34, "École x"),
        (35, "a " * 12),
    ]
    rows = [(i, generate_text(i), "web") for i in range(90)] + EDGE_CASE_ROWS
    rows += [(100, generate_text(200, "xyz"), "web"), (101, "a " * 40, "web")]

    winnowing = Winnowing(gram_words=gram_words)
    overlaps_by_doc_id = collect_by_doc_id(
        winnowing.overlaps(documents(spark, rows), make_benchmark_df(spark, items))
    )
    assert len(overlaps_by_doc_id) == len(set(rows))
    for doc_id, text, _ in rows:
        row = overlaps_by_doc_id[doc_id]
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert (row.n_words, matched_positions, row.item_ids) == reference_overlap(
            text, items
        )
        assert row.n_hit == len(matched_positions)


def test_decontaminate_keeps_nine_word_overlap_and_drops_ten(spark):
    item_words = tokenize_words(generate_prose(1))
    rows = [
        (n, " ".join(["start", *item_words[20 : 20 + n], "end"]), "web")
        for n in (9, 10)
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    clean_df = Winnowing().decontaminate(
        docs_df, make_benchmark_df(spark, [(1, generate_prose(1))])
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        docs_df.filter("doc_id IS DISTINCT FROM 10")
    )


def test_salts_skewed_keys_when_benchmark_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    docs_df = documents(
        spark,
        [
            (i, f"{generate_prose(i)} {generate_prose(999, 12 * (i > 9))}")
            for i in range(300)
        ],
    )
    overlaps_df = Winnowing().overlaps(
        docs_df, make_benchmark_df(spark, [(1, generate_prose(999))])
    )
    assert [row.n_hit for row in overlaps_df.orderBy("doc_id").collect()] == [
        0
    ] * 10 + [12] * 290
    assert "salt" in overlaps_df._jdf.queryExecution().executedPlan().toString()


def test_empty_inputs_produce_no_overlaps(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = make_benchmark_df(spark, [(1, "some words")])
    assert collect_by_doc_id(Winnowing().overlaps(docs_df, benchmark_df.limit(0)))[1][
        1:5
    ] == (2, 0, [], [])
    assert Winnowing().overlaps(docs_df.limit(0), benchmark_df).count() == 0
