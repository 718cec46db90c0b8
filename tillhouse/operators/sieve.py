"""Bloom filtering to drop non-matching rows before a join's shuffle.

The other side's keys are hashed into a Bloom filter, a table of 64-bit words that is small enough to
broadcast. It has no false negatives but some false positives, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.sizes import fits_broadcast

KEYS_PER_WORD = 4
BITS_PER_KEY = 3
# Maximum filter size. The false positive rate rises once the number of keys exceeds its capacity.
MAX_WORDS = 2**21


def flag_candidates(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the key is not in `other_df`. Key matching is null-safe.

    `other_df` is scanned twice, so it should be materialized.
    """
    types = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(types[name]) for name in key))
    num_words = min(other_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        ),
    )
    hash_cols = pmod(key_hash, lit(num_words)).alias("_word"), mask.alias("_bits")
    bloom_df = (
        other_df.select(*hash_cols).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    all_set = col("_set").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    return (
        df.select("*", *hash_cols)
        .join(broadcast(bloom_df), "_word", "left")
        .select(*df.columns, all_set.alias(flag_col))
    )


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key may occur in `other_df`, or all rows if its keys are small enough to broadcast."""
    if fits_broadcast(other_df.select(*key)):
        return df
    return (
        flag_candidates(df, other_df, key, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )
