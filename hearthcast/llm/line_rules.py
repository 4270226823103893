"""Line-first cleaning, in built-in functions only and without a shuffle.

Every line is held against punctuation, navigation and boilerplate rules, and removed if it fails
one. A document is rejected if that costs it too much of its text, or if it was too short or too
repetitive to begin with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hearthcast.llm.text import (
    WHITESPACE,
    bind_once,
    count_matches,
    null_to_empty,
    split_words,
)

# Lines that consist of nothing but one of these are the controls of a web page.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next( page)?",
    "prev(ious)?( page)?",
    "back( to top)?",
    "skip to (main )?content",
    "(log|sign) ?(in|out|up)",
    "register",
    "about( us)?",
    "contact( us)?",
    "(read|learn|show|load) more",
    "share( this)?",
    "print",
    "site ?map",
    r"page \d+( of \d+)?",
    "(add to|view) (cart|basket)",
    "leave a (comment|reply)",
)

# Short lines that contain one of these are the small print of a web page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie (policy|settings)",
    "uses? cookies",
    "accept (all )?cookies",
    "terms (of (use|service)|and conditions)",
    "enable javascript",
    "javascript is (disabled|required)",
    "subscribe to our",
    "sign up for our",
    "follow us on",
    "click here",
    "powered by",
    "lorem ipsum",
    r"copyright (\(c\) |© )?\d{4}",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

_NAVIGATION_PATTERN = (
    rf"(?i)\A[^\p{{L}}\d]*+({'|'.join(NAVIGATION_LABELS)})[^\p{{L}}\d]*+\z"
)
_BOILERPLATE_PATTERN = rf"(?iu)\b({'|'.join(BOILERPLATE_PHRASES)})\b"
_SENTENCE_END_PATTERN = rf"""[.!?…]["'”’»)\]]*(?![^{WHITESPACE}])|[。！？।؟]"""
_MENU_SEPARATOR_PATTERN = " [|>»›•·/] "
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class LineRules:
    """The thresholds of the rules.

    A line fails as ``navigation`` if it is a page control, or has two or more separators such as
    ``|`` with at most ``max_menu_entry_chars`` characters per entry. It fails as ``boilerplate`` if
    it has a stock phrase and at most ``max_boilerplate_chars`` characters. It is ``unpunctuated``
    if no sentence ends in it, and ``overpunctuated`` if runs of marks, such as ``!!`` or ``$$$``,
    make up over ``max_mark_share`` of it. An ellipsis is no such run.

    A document needs ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    three-word windows, and may lose at most ``max_lost_share`` of its lines' characters.
    """

    max_menu_entry_chars: int = 30
    max_boilerplate_chars: int = 200
    max_mark_share: float = 0.1
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4

    def failed_rule(self, line: Column) -> Column:
        """The first rule that a line fails, or null. A line without words fails none."""
        n_chars = length(line)
        n_separators = count_matches(line, _MENU_SEPARATOR_PATTERN)
        is_menu = (n_separators >= 2) & (
            n_chars <= self.max_menu_entry_chars * (n_separators + 1)
        )
        is_control = line.rlike(_NAVIGATION_PATTERN)
        has_phrase = line.rlike(_BOILERPLATE_PATTERN)
        n_marks = n_chars - length(regexp_replace(line, r"[!#-&*+<-@^_|~]{2,}", ""))
        return (
            when(~_has_word(line), lit(None))
            .when(is_menu | is_control, "navigation")
            .when((n_chars <= self.max_boilerplate_chars) & has_phrase, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN), "unpunctuated")
            .when(n_marks > self.max_mark_share * n_chars, "overpunctuated")
        )

    def verdict(self, text: Column) -> Column:
        """A struct of everything that :meth:`report` lists, but for the id."""

        def decide(found: Column) -> Column:
            base, lines = found.base, found.lines
            is_repetitive = (
                100 * base.n_repeat_words > self.max_repeat_percent * base.n_words
            )
            base_failed = (base.n_words < self.min_words) | is_repetitive
            counts = (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
            return struct(
                *(base[name].alias(name) for name in counts),
                base_failed.alias("base_failed"),
                (~base_failed & (lines.lost_share <= self.max_lost_share)).alias(
                    "kept"
                ),
                *(
                    lines[name].alias(name)
                    for name in ("lost_share", "removed", "clean_text")
                ),
            )

        text = null_to_empty(text)
        judged = transform(
            split(text, "\n"),
            lambda line, no: struct(
                no.alias("line_no"),
                self.failed_rule(line).alias("rule"),
                line.alias("line"),
            ),
        )
        base = bind_once(split_words(text), lambda words: _base_counts(text, words))
        return bind_once(
            struct(
                base.alias("base"),
                bind_once(judged, _build_cleaning_result).alias("lines"),
            ),
            decide,
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """One row per input row, repeated ones included, with its ``doc_id`` even if null.

        ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
        the whole text as it came, however long, and ``base_failed`` says that it was too short or
        too repetitive. ``removed`` lists the failed lines by number and rule, ``lost_share`` is
        their share and ``clean_text`` the rest. ``kept`` is the verdict; a tie with a limit passes.

        A null text is empty, and so rejected. Other columns are not read, and an empty table
        gives an empty one.
        """
        return docs.select("doc_id", inline(array(self.verdict(col("text")))))

    def clean(self, docs: DataFrame) -> DataFrame:
        """The kept rows with all their columns, and ``text`` without the failed lines."""
        verdict = explode(array(self.verdict(col("text")))).alias("verdict")
        kept = docs.select(struct("*").alias("row"), verdict).filter("verdict.kept")
        cleaned = col("row").withField("text", col("verdict.clean_text"))
        return kept.select(cleaned.alias("row")).select("row.*")


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE}]")


def _count_chars(texts: Column) -> Column:
    return length(concat_ws("", texts)).cast("bigint")


def _build_cleaning_result(judged: Column) -> Column:
    failed = F.filter(judged, lambda each: each.rule.isNotNull())
    passed = F.filter(judged, lambda each: each.rule.isNull())
    return struct(
        (_count_chars(failed.line) / greatest(_count_chars(judged.line), lit(1))).alias(
            "lost_share"
        ),
        transform(failed, lambda each: each.dropFields("line")).alias("removed"),
        concat_ws("\n", passed.line).alias("clean_text"),
    )


def _base_counts(text: Column, words: Column) -> Column:
    worded_lines = F.filter(split(text, "\n"), _has_word)
    n_dup_lines = bind_once(
        worded_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    return struct(
        size(words).cast("bigint").alias("n_words"),
        _count_chars(words).alias("word_chars"),
        count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
        n_dup_lines.cast("bigint").alias("n_dup_lines"),
        _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting puts equal windows side by side."""
    steps = range(_REPEAT_WINDOW)
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    windows = transform(
        starts, lambda at: concat_ws(" ", *(words[at + n] for n in steps))
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, no: Column) -> Column:
            before = get(ordered, no - 1)
            after = get(ordered, no + 1)
            return (each.window == before.window) | (each.window == after.window)

        return F.filter(ordered, has_twin).start

    ordered = sort_array(arrays_zip(windows.alias("window"), starts.alias("start")))
    repeated = bind_once(ordered, repeated_starts)
    covered = transform(repeated, lambda at: array(*(at + n for n in steps)))
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(words) > _REPEAT_WINDOW, n_covered).otherwise(0)
