"""Expressions for parsing CSV text when the schema varies between files.

Spark's CSV reader requires one schema for all files, does not track line numbers and parses ``4d``
as a number. These expressions parse strictly instead: malformed values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

from hearthcast.functions.columns import ColumnOrName, as_column
from hearthcast.functions.numeric import finite_or_null

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"


def split_lines(text: ColumnOrName) -> Column:
    """Split text into non-empty lines, stripping the byte-order mark. Null yields no lines."""
    body = regexp_replace(coalesce(text, lit("")), r"\A\x{FEFF}", "")
    return array_remove(split(body, r"\r?\n"), "")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into raw fields, preserving quotes. See :func:`field_text`."""
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, preserving spaces."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def field_text(field: Column) -> Column:
    """Unquote a field, then trim leading and trailing spaces."""
    return trim(unquote(field))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent, or return null."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-mm-dd date, or return null."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_identifier(text: ColumnOrName) -> Column:
    """Parse an unsigned integer of 1 to 18 digits, or return null."""
    text = as_column(text)
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))
