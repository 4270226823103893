"""Join and union helpers that make the join strategy explicit.

Spark estimates an array's size as one element and an exploded table's size as that of its input.
It therefore underestimates array-packed or exploded sheets by a factor of hundreds and would
broadcast them. To prevent this, joins declare which side is bounded and which grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

MAX_BROADCAST_ROWS = 200_000
MAX_ISIN_KEYS = 50


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an unbounded side, so it is never broadcast and can spill to disk."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows``, its known upper bound, is within the limit."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else with_shuffle_hint(df)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in the single column of ``keys_df``.

    Small key sets become an ``isin`` filter, which allows predicate pushdown. Larger ones are
    broadcast up to the row limit, avoiding a shuffle that sends all rows for a key to one task.
    """
    (key_col,) = keys_df.columns
    collected_keys = keys_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(collected_keys) <= MAX_ISIN_KEYS:
        return df.filter(col(key_col).isin(collected_keys[key_col].to_pylist()))
    if len(collected_keys) <= MAX_BROADCAST_ROWS:
        keys_df = keys_df.sparkSession.createDataFrame(collected_keys, keys_df.schema)
    return df.join(
        broadcast_if_small(keys_df, len(collected_keys)), key_col, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_index(dfs: Iterable[DataFrame], index_col: str) -> DataFrame:
    """Like :func:`union_all`, but record each input DataFrame's position in ``index_col``."""
    return union_all(df.withColumn(index_col, lit(idx)) for idx, df in enumerate(dfs))
