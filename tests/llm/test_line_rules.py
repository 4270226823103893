"""The boilerplate and low-quality lines in these tests are synthetic."""

import random
import re
from collections import Counter

from hearthcast.llm.line_rules import LineRules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_prose,
    has_no_python_udfs,
    split_on_whitespace,
)

BAD_LINES = {
    "Home | News | Sport | Contact us.": "navigation",
    "« Back to top »": "navigation",
    "© Example Ltd. ALL RIGHTS RESERVED.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading about version 2.0": "unpunctuated",
    "BUY!!! NOW$$$ CHEAP### DEAL!!": "overpunctuated",
}


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    stats = (len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines)))
    return *stats, len(repeated_positions), failed


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "A\t",
        "c\n",
        "\n",
        " \n",
        "$|\r\n",
        "é😀 ",
        *(f"{n} " for n in range(3)),
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i)), "web") for i in range(200)
    ] + EDGE_CASE_ROWS
    report = LineRules().report(documents(spark, rows))
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text, _ in rows)
    actual = report.collect()
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row.kept and row.base_failed for row in actual)
    assert has_no_python_udfs(report)


def test_removes_failed_lines_and_preserves_remaining_text(spark):
    valid_text = generate_prose(1, 200) + '\n\n"Quoted, with 50% off... or so."'
    docs = documents(spark, [(1, "\n".join([*BAD_LINES, valid_text]))])
    (row,) = LineRules().report(docs).collect()
    assert [tuple(removal) for removal in row.removed] == list(
        enumerate(BAD_LINES.values())
    )
    assert (row.kept, row.clean_text) == (True, valid_text)
    assert (
        LineRules().clean(docs).collect()
        == documents(spark, [(1, valid_text)]).collect()
    )


def test_rejects_document_exceeding_max_lost_share(spark):
    valid_text = generate_prose(1, 100).replace("\n", " ")
    docs = documents(
        spark,
        [
            (extra_chars, f"{valid_text}\n{'x' * (len(valid_text) + extra_chars)}")
            for extra_chars in (0, 1)
        ],
    )
    actual = collect_by_doc_id(LineRules(max_lost_share=0.5).report(docs))
    assert [(actual[doc_id].base_failed, actual[doc_id].kept) for doc_id in (0, 1)] == [
        (0, 1),
        (0, 0),
    ]


def test_keeps_only_prose_from_edge_case_rows_and_handles_empty_input(spark):
    cleaned_rows = LineRules().clean(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [row.doc_id for row in cleaned_rows] == [905, 906, 907, 908, 908, None]
    assert LineRules().report(documents(spark, [])).count() == 0
