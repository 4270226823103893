"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from hearthcast.sources.schemas import create_small_df

_SYLLABLES = (
    "an",
    "be",
    "co",
    "den",
    "el",
    "fa",
    "gor",
    "hi",
    "is",
    "lu",
    "mé",
    "on",
    "ra",
    "st",
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "label",
        "score",
        "size",
        "start",
        "block",
        "shard",
        "slot",
        "content",
    ),
    *("fingerprint", "words", "term", "verdict", "salt", "epoch", "a.b"),
)


def generate_prose(seed, n_words=80):
    """Generate lines of random pseudo-words, each capitalized and ending in a period."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


# Nulls, empty and very long texts, ties, a duplicate row, and tricky Unicode and control characters.
EDGE_CASE_ROWS = [
    (900, None, "web"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c", "web"),
    (903, "One", "books"),
    (904, "ÉCOLE École x K İ 😀 a\x00b\x1cc d", None),
    (905, generate_prose(905, 60_000), "books"),
    (906, generate_prose(906), "web"),
    (907, generate_prose(906), "web"),
    (908, generate_prose(908), "web"),
    (908, generate_prose(908), "web"),
    (None, generate_prose(909), "books"),
    (-5, "x" * 30_000, "web"),
]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding the CLASHING_NAMES columns."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    docs_df = create_small_df(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    )
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def labels(spark, labels_by_doc_id):
    return create_small_df(spark, labels_by_doc_id.items(), "doc_id bigint, label int")


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def has_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|InArrow", plan)
