"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

The key seeds a pseudorandom generator that yields increasing shard ids, and is assigned to the
last one in range. No hash ring or lookup table is needed. Growing from ``n`` to ``m`` shards moves
a fraction ``1 - n/m`` of the keys, all of them into the new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hearthcast.functions.columns import quoted
from hearthcast.llm.keys import with_cumulative_offset

# The paper's 64-bit multiplier, split so that products with 32-bit values fit in a signed long.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_MASK = 0xFFFFFFFF

# A key needs ln(shards) jumps on average. The probability of reaching this limit is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the published algorithm bit for bit."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"the number of shards must be a positive int, not {n_shards}")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "ahead": next_shard}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        product = state.low * _MULTIPLIER_LOW + 1
        cross_terms = (state.low * _MULTIPLIER_HIGH).bitwiseAND(_LOW_32_MASK) + (
            state.high * _MULTIPLIER_LOW
        ).bitwiseAND(_LOW_32_MASK)
        high = (shiftright(product, 32) + cross_terms).bitwiseAND(_LOW_32_MASK)
        next_shard = floor(
            (state.ahead + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
        )
        next_state = make_state(
            high, product.bitwiseAND(_LOW_32_MASK), state.ahead, next_shard
        )
        return when(state.ahead < n_shards, next_state).otherwise(state)

    initial_state = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
    )
    jumps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(jumps, initial_state, jump).shard.cast("int")


def compute_shard_id(df: DataFrame, n_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard. Integer keys are used as is (null as 0); other types are hashed."""
    if isinstance(df.schema[key].dataType, IntegralType):
        return jump_hash(coalesce(col(key).cast("bigint"), lit(0)), n_shards)
    return jump_hash(xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless zero-based position within the shard.

    Slots follow a seeded random order. The shard depends only on the key and the shard count, so
    null, empty and long texts get no special treatment, and neither do null keys. Duplicate rows
    and rows with the same key share a shard but get distinct slots. Existing ``shard`` or ``slot``
    columns are replaced, and all others are preserved. Empty input produces empty output.
    """
    row = struct(*map(quoted, df.drop("shard", "slot").columns))
    sharded = df.select(
        compute_shard_id(df, n_shards, key).alias("shard"),
        col(key).alias("key"),
        xxhash64(row.cast("string")).alias("content"),
        row.alias("row"),
    )
    numbered = with_cumulative_offset(
        sharded, "shard", ["key", "content"], lit(1), "slot", seed
    )
    return numbered.select("row.*", "shard", "slot")


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return rows that move when shards are added, with their ``shard`` and new ``grown_shard``."""
    shard_cols = {
        "shard": compute_shard_id(df, n_shards, key),
        "grown_shard": compute_shard_id(df, new_n_shards, key),
    }
    return df.withColumns(shard_cols).filter(col("shard") != col("grown_shard"))


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet to a new directory, with one ``shard=<n>`` partition per shard."""
    assigned = assign_shards(df, n_shards, key)
    ordered = assigned.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(output_dir)
