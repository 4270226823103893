"""Expressions over many columns or literals, built without a JVM call per element."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, lit, split

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr(f"array({', '.join(map(quoted, names))})").cast("array<double>")


def string_array(values: Sequence[str]) -> Column:
    """Build an array literal from single-line strings."""
    return (
        split(lit("\n".join(values)), "\n") if values else array().cast("array<string>")
    )


def count_nulls(names: Sequence[str]) -> Column:
    """Count the nulls across the named columns in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in names))


def all_not_null(names: Sequence[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))
