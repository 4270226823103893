"""Numeric expressions. A null operand or a zero divisor returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when, xxhash64

from hearthcast.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the change from ``old`` to ``new`` as a fraction of ``old``."""
    return try_divide(new, old) - 1


def inflation_adjust(amount: ColumnOrName, cpi: ColumnOrName = "cpi") -> Column:
    """Convert a nominal amount to real terms, using the base period where the CPI is 100."""
    return try_divide(amount, cpi) * 100


def direction_label(
    current: ColumnOrName, future: ColumnOrName, unknown: int | None = None
) -> Column:
    """Return 1 if ``future`` exceeds ``current``, 0 if not, or ``unknown`` if either is null."""
    return coalesce((as_column(future) > as_column(current)).cast("int"), lit(unknown))


def predict_direction(p_up: ColumnOrName = "p_up", *, ties_up: bool = False) -> Column:
    """Return 1 if ``p_up`` exceeds 0.5, else 0. With ``ties_up``, exactly 0.5 also maps to 1."""
    p_up = as_column(p_up)
    return (p_up >= 0.5 if ties_up else p_up > 0.5).cast("int")


def seeded_random_bit(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniform 0 or 1, so the result is stable across task retries."""
    return (xxhash64(lit(seed), *keys) < 0).cast("int")
