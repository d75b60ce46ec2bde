"""Bloom filter pre-filtering to drop non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**26 bits, with three bits set per key. With five million keys, the false positive rate is about 1%.
FILTER_WORDS = 2**20


def bloom_prefilter(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose ``join_keys`` occur in ``other_df``, nulls included, plus some false positives.

    Rows with equal keys are either all kept or all dropped. The keys of ``other_df`` are aggregated into a blocked
    Bloom filter and broadcast. The filter has at most ``num_words`` rows regardless of key cardinality. The join keys
    must have the same types in both DataFrames.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int")
        for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
