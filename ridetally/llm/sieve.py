"""Bloom filter joins of a large table to a much smaller one that grows with the corpus and must not be broadcast.

A blocked Bloom filter of the small side's keys, at most 2 ** 20 words in size, is broadcast instead. Only rows that
pass the filter are shuffled for the exact join. It prunes most non-matching rows up to about 20 million keys. Beyond
that it saturates and the false positive rate rises, which affects performance but not results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20


def bloom_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``large_df`` to the materialized ``small_df`` on ``key``."""
    return apply_bloom_filter(large_df, small_df, key).join(small_df.hint("merge"), key)


def bloom_left_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Left join ``large_df`` to the materialized ``small_df`` on ``key``. Scans ``large_df`` twice."""
    joined = apply_bloom_filter(large_df, small_df, key).join(
        small_df.hint("merge"), key, "left"
    )
    return joined.unionByName(
        apply_bloom_filter(large_df, small_df, key, "left_anti"),
        allowMissingColumns=True,
    )


def bloom_anti_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``large_df``, unchanged, whose ``key`` is not in the materialized ``small_df``."""
    packed = large_df.select(key, F.struct("*").alias("row"))
    excluded_keys = small_df.select(key, F.lit(True).alias("listed"))
    return (
        bloom_left_join(packed, excluded_keys, key)
        .filter(F.col("listed").isNull())
        .select("row.*")
    )


def apply_bloom_filter(
    large_df: DataFrame, small_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose integer ``key`` may be in ``small_df`` or, with ``left_anti``, definitely is not."""
    word_idx, mask = _bloom_word_and_mask(key)
    bloom_filter = small_df.groupBy(word_idx.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_idx == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return large_df.join(F.broadcast(bloom_filter), might_contain, how)


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its three-bit mask within that word."""
    hash_expr = f"xxhash64(bigint({key}))"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return F.expr(f"shiftrightunsigned({hash_expr}, {64 - _WORD_BITS})"), F.expr(
        mask_expr
    )
