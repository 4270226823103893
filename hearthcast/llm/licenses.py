"""Licence detection by ordered signature rules, in built-in functions only.

A text is reduced to its lower-case words. Only the signatures whose keywords are among them are
run on it, so most documents meet no regular expression at all. Where detections overlap, one that
lies inside another is suppressed, and otherwise the one of lower priority.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from hearthcast.functions.columns import string_array
from hearthcast.llm.keys import document_key
from hearthcast.llm.text import NON_ALPHANUMERIC, bind_once, split_words
from hearthcast.operators.joins import broadcast_if_small
from hearthcast.sources.schemas import create_small_df

SIGNATURE_FILE = Path(__file__).with_name("license_signatures.txt")

# The kinds of evidence, from the highest priority down, with the confidence that each gives.
CONFIDENCE = {
    "denial": 0.0,
    "identifier": 1.0,
    "text": 0.95,
    "link": 0.9,
    "version": 0.85,
    "name": 0.6,
    "family": 0.5,
    "hint": 0.3,
}

# Detections are compared with those that start at most this many words away.
MAX_SIGNATURE_WORDS = 64

_RULE_SCHEMA = (
    "rule_no int, label string, kind string, priority int, confidence double, "
    "keyword string, keywords array<string>, pattern string"
)
_MATCH_MARKER = "\x01"


@dataclass(frozen=True)
class Signature:
    """A regular expression on lower-case words joined by single spaces, and what it shows.

    Its keywords are written in capitals. They must be whole words outside any brackets, so that
    every match contains them. A match may span up to ``MAX_SIGNATURE_WORDS`` words. A ``denial``
    gives no label, and serves to suppress the detections inside it.
    """

    label: str
    kind: str
    pattern: str

    def __post_init__(self) -> None:
        required = self.pattern
        while required != (shorter := re.sub(r"\([^()]*\)", "~", required)):
            required = shorter
        if self.kind not in CONFIDENCE or "|" in required or not self.keywords:
            raise ValueError(
                f"a signature needs a known kind and a required keyword: {self}"
            )
        if self.keywords != _extract_keywords(required):
            raise ValueError(f"a keyword must not stand in brackets: {self}")

    @property
    def keywords(self) -> list[str]:
        """The words without which the pattern cannot match."""
        return _extract_keywords(self.pattern)


def read_signatures(path: Path = SIGNATURE_FILE) -> list[Signature]:
    """The signatures of a file with lines ``label: pattern`` under headings ``[kind]``."""
    signatures, kind = [], ""
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, pattern = line.split(": ", 1)
            signatures.append(Signature(label, kind, pattern))
    return signatures


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, all ``detections``, their ``labels`` and a ``score``.

    A detection runs from word ``start`` up to ``end``, counted from 0, and may be ``suppressed``.
    The others give the labels, and the score is their highest confidence, or 0. Detections that
    tie in extent or priority are decided by the order of the signatures.

    Null and empty texts have no words, and long ones are scanned whole. Repeated rows give one
    row, and a null id is an id like any other. Other columns are not read, and an empty table
    gives an empty one. No text is shuffled.
    """
    found = _detect_signatures(
        docs, read_signatures() if signatures is None else signatures
    ).distinct()
    nearby = Window.partitionBy("key").orderBy("start")
    nearby = nearby.rangeBetween(-MAX_SIGNATURE_WORDS, MAX_SIGNATURE_WORDS)
    rivals = collect_list(struct("start", "end", "priority", "rule_no")).over(nearby)
    judged = found.withColumn("rivals", rivals).withColumn(
        "suppressed", exists("rivals", _is_suppressed_by)
    )

    detection = when(
        isnotnull("end"), struct("start", "end", "label", "kind", "suppressed")
    )
    stands = ~col("suppressed") & (col("kind") != "denial")
    return (
        judged.groupBy("key", "n_words")
        .agg(
            sort_array(collect_list(detection)).alias("detections"),
            sort_array(collect_set(when(stands, col("label")))).alias("labels"),
            F.max(when(stands, col("confidence")).otherwise(0.0)).alias("score"),
        )
        .select("key.doc_id", "n_words", "detections", "labels", "score")
    )


def _detect_signatures(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """One row per match of a signature, and one of nulls for every document."""
    described = (
        (no, s.label, s.kind, list(CONFIDENCE).index(s.kind), CONFIDENCE[s.kind])
        + (s.keywords[0], s.keywords, f" (?:{s.pattern.lower()})(?= )")
        for no, s in enumerate(signatures)
    )
    rules = broadcast_if_small(
        create_small_df(docs.sparkSession, described, _RULE_SCHEMA), len(signatures)
    )
    keywords = string_array(
        sorted({word for each in signatures for word in each.keywords})
    )

    def skim(words: Column) -> Column:
        present = array_intersect(words, keywords).alias("present")
        return array(struct(size(words).cast("bigint").alias("n_words"), present))

    skimmed = inline(bind_once(split_words(lower("text"), NON_ALPHANUMERIC), skim))
    padded = concat(lit(" "), "text", lit(" "))
    spaced = regexp_replace(padded, f"[{NON_ALPHANUMERIC}]+", " ")
    plain = when(
        size("present") > 0, translate(spaced, ascii_uppercase, ascii_lowercase)
    )
    is_gated_in = size(array_except("keywords", "present")) == 0
    matches = when(is_gated_in & rlike("plain", "pattern"), _match_spans())
    return (
        docs.select(document_key(), "text", skimmed)
        .withColumn("plain", plain)
        .withColumn("keyword", explode(array_append("present", None)))
        .join(rules, "keyword", "left")
        .select("*", inline_outer(matches))
        .filter(isnull("keyword") | isnotnull("start"))
        .drop("text", "present", "plain", "keyword", "keywords", "pattern")
    )


def _match_spans() -> Column:
    """The word ranges that ``pattern`` matches in ``plain``, found by marking their starts."""
    marked = split(
        regexp_replace("plain", col("pattern"), lit(f"{_MATCH_MARKER}$0")), " "
    )
    starts = array_compact(
        transform(marked, lambda word, no: when(word.endswith(_MATCH_MARKER), no))
    )
    return zip_with(
        starts,
        regexp_extract_all("plain", col("pattern"), 0),
        lambda at, words: struct(
            at.alias("start"), (at + size(split_words(words))).alias("end")
        ),
    )


def _is_suppressed_by(rival: Column) -> Column:
    """Whether another detection suppresses that of the current row."""
    start, end = col("start"), col("end")
    covers = (rival.start <= start) & (rival.end >= end)
    is_covered = (rival.start >= start) & (rival.end <= end)
    overlaps = (rival.start < end) & (rival.end > start)
    goes_first = array(rival.priority, rival.rule_no) < array("priority", "rule_no")
    return when(covers != is_covered, covers).otherwise(overlaps & goes_first)


def _extract_keywords(pattern: str) -> list[str]:
    return [word.lower() for word in re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", pattern)]
