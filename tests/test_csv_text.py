"""Compare the CSV parsing expressions with Python's own parsers on synthetic text."""

import csv
import math
from datetime import date
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from hearthcast.functions.csv_text import (
    field_text,
    parse_date,
    parse_number,
    split_fields,
    split_lines,
)
from hearthcast.sources.schemas import create_small_df
from tests.support import collect_columns

UNQUOTED_FIELDS = st.text("a1 \té\\", max_size=4)
QUOTED_FIELDS = st.text('a ,"\\', max_size=5).map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
LINES = st.lists(UNQUOTED_FIELDS | QUOTED_FIELDS, min_size=2, max_size=5).map(",".join)


def evaluate_expression(spark, expression, texts):
    df = create_small_df(spark, enumerate(texts), "no int, text string")
    return collect_columns(df.select("no", expression.alias("result")), "no")["result"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(LINES, min_size=30, max_size=30))
def test_split_fields_matches_csv_module(spark, lines):
    expected = [[field.strip(" ") for field in fields] for fields in csv.reader(lines)]
    assert (
        evaluate_expression(spark, transform(split_fields("text"), field_text), lines)
        == expected
    )


def test_split_lines_handles_lf_and_crlf_and_skips_empty_lines(spark):
    texts = [None, "", "\N{BYTE ORDER MARK}a\r\n\r\n \nb\rc\n\nd"]
    assert evaluate_expression(spark, split_lines("text"), texts) == [
        [],
        [],
        ["a", " ", "b\rc", "d"],
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("9.e-+d", repeat=length)
    ]
    assert evaluate_expression(spark, parse_number("text"), texts) == list(
        map(parse_finite_float, texts)
    )
    invalid_texts = [
        "NaN",
        "Infinity",
        "1_0",
        "0x1p3",
        "1\n",
        " 1",
        "٣",
        "4%",
        "1,200.5",
    ]
    assert set(evaluate_expression(spark, parse_number("text"), invalid_texts)) == {
        None
    }


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid_texts = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "20240229",
        "2024-02-29T",
        "0000-01-01",
        "",
    ]
    parsed = evaluate_expression(
        spark, parse_date("text"), ["2024-02-29", *invalid_texts]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_texts)
