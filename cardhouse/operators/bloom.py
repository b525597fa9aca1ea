"""A Bloom filter stored as a table, so that it is built and probed in parallel and never has to fit in memory.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight 64-bit
words and sets one bit in each. Building is an aggregation by block, and probing is a join on block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
COLUMNS = ("block", "blocks", *WORD_COLUMNS)
# Gives a false positive rate of about 0.3%.
BITS_PER_KEY = 13


def build_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter on `key`, sized for `capacity` keys. Empty blocks are omitted."""
    return _build_filter_blocks(
        df, key, max(1, math.ceil(capacity * BITS_PER_KEY / (64 * len(WORD_COLUMNS))))
    )


def get_filter_capacity(bloom: DataFrame) -> int:
    return _get_block_count(bloom) * 64 * len(WORD_COLUMNS) // BITS_PER_KEY


def build_compatible_filter(df: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """Build a filter on `key` with the same block count as `bloom`, so `merge_filters` can combine them."""
    return _build_filter_blocks(df, key, _get_block_count(bloom))


def merge_filters(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block", "blocks").agg(
        *(F.bit_or(word).alias(word) for word in WORD_COLUMNS)
    )


def probe_filter(df: DataFrame, key: str, bloom: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`: false if the row's key is definitely not in the filter, true if it may be."""
    probed = df.withColumn("block", _block(key, _get_block_count(bloom))).join(
        bloom, "block", "left"
    )
    bits_set = (
        F.col(word).bitwiseAND(_bit_mask(key, index)) != 0
        for index, word in enumerate(WORD_COLUMNS)
    )
    return probed.select(
        *df.columns, F.coalesce(F.least(*bits_set), F.lit(False)).alias(flag_col)
    )


def _build_filter_blocks(df: DataFrame, key: str, blocks: int) -> DataFrame:
    words = (
        F.bit_or(_bit_mask(key, index)).alias(word)
        for index, word in enumerate(WORD_COLUMNS)
    )
    return df.groupBy(_block(key, blocks)).agg(
        F.lit(blocks).cast("bigint").alias("blocks"), *words
    )


def _get_block_count(bloom: DataFrame) -> int:
    first_row = bloom.select("blocks").first()
    return first_row[0] if first_row else 1


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def _bit_mask(key: str, word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftright(xxhash64({key}, 'bits'), {6 * word_index}) & 63))"
    )
