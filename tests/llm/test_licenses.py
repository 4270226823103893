"""The licence notices in these tests are synthetic and do not apply to any work."""

import re

import pytest

from hearthcast.llm.licenses import Signature, read_signatures, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    tokenize_words,
    generate_prose,
    has_no_python_udfs,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kam mit einer License, submit license.": [],
    "MİT license": [],
    "GNU General\nPublic License, version 3 or later": ["gpl-3.0-or-later"],
    "the GNU Lesser GPL": ["lgpl"],
    "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
    "CC BY-NC-SA 4.0; pictures cc-by, cc_by.": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "It is not licensed under the Apache License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "see opensource.org/licenses/BSD-3-Clause license": ["bsd-3-clause"],
    f"{generate_prose(1, 50_000)} Apache License, Version 2.0": ["apache-2.0"],
    "mit license " * 5000: ["mit"],
}


@pytest.fixture(scope="module")
def rows():
    return [
        (doc_id, text, "web") for doc_id, text in enumerate(NOTICES)
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def found(spark, rows):
    scanned_df = scan_licenses(documents(spark, rows + rows[:1]))
    assert has_no_python_udfs(scanned_df)
    assert scanned_df.count() == len(set(rows))
    return collect_by_doc_id(scanned_df)


def test_most_specific_detection_determines_label(found):
    assert [found[doc_id].labels for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )
    assert [found[doc_id].score for doc_id in (0, 1, 5, 900)] == [0.5, 0, 1, 0]


def test_keyword_prefilter_preserves_all_matches(found, rows):
    for doc_id, text, _ in rows:
        normalised = f" {' '.join(tokenize_words(text))} "
        expected = [
            (
                normalised.count(" ", 0, match.start()),
                normalised.count(" ", 0, match.end()),
                signature.label,
            )
            for signature in read_signatures()
            for match in re.finditer(
                f" (?:{signature.pattern.lower()})(?= )", normalised
            )
        ]
        assert [detection[:3] for detection in found[doc_id].detections] == sorted(
            expected
        )
        assert found[doc_id].n_words == len(tokenize_words(text))


def test_overlaps_resolve_by_containment_then_priority_then_order(spark):
    signatures = [
        Signature("inside", "identifier", "B"),
        Signature("first", "name", "a B c"),
        Signature("same", "name", "A b c"),
        Signature("crossing", "hint", "C d"),
        Signature("apart", "hint", "E"),
    ]
    (row,) = scan_licenses(documents(spark, [(1, "a b c d e")]), signatures).collect()
    assert (row.labels, len(row.detections)) == (["apart", "first"], 5)


@pytest.mark.parametrize("pattern", ["no keyword", "(MAYBE )?word", "THIS|that"])
def test_signature_rejects_missing_or_optional_keywords(pattern):
    with pytest.raises(ValueError, match="keyword"):
        Signature("label", "name", pattern)


def test_empty_input_returns_no_licences(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
