"""Pre-filter the rows that a merge cannot affect, to avoid shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    shiftright,
    xxhash64,
)

# The maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_WORDS = 1 << 20


def _bloom_filter_bits(key: Sequence[Column]) -> dict[str, Column]:
    """Hash a key to its Bloom filter word index and a mask of three bits in that word."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 46, 52)
    )
    return {
        "_word": key_hash.bitwiseAND(_WORDS - 1),
        "_bits": bit1.bitwiseOR(bit2).bitwiseOR(bit3),
    }


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that do not.

    ``keys`` contains only the key columns, and null is a valid key value. Every row is in exactly
    one result, and there are no false negatives. The first result has false positives, more so as
    tens of millions of keys saturate the filter, so it still needs an exact comparison.
    """
    # Cast the keys first, because equal numbers of different types have different hashes.
    cast_keys = [col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    bloom = (
        keys.withColumns(_bloom_filter_bits(cast_keys))
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    hashed = df.withColumns(_bloom_filter_bits([col(name) for name in keys.columns]))
    joined = hashed.join(broadcast(bloom), "_word", "left")
    may_match = expr("(_set & _bits) <=> _bits")
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the distinct keys that occur more than once."""
    counts = keys.groupBy(*keys.columns).agg(count("*").alias("_rows"))
    return counts.filter("_rows > 1").drop("_rows")
