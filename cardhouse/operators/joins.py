"""Many-to-one joins that handle key skew on the left side.

The right side is broadcast only if it passes a size check. Otherwise both sides are shuffled and, if
`spread_by` is given, the left side's hot keys are salted. `spread_by` is a `SaltingStrategy` for that
side's stored source rows or, if the side is cheap to rescan, just the name of its id column. Without it,
the join plan still allows adaptive query execution (AQE) to split skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.operators.skew import SALT_COLUMN, SaltingStrategy, salt_hot_keys
from cardhouse.runtime.sizes import (
    BROADCAST,
    with_join_hint,
    is_broadcastable,
    choose_join_strategy,
)

# Number of 64-bit words in a bitmap filter (4 MB in total).
BITMAP_FILTER_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | SaltingStrategy | None = None,
) -> DataFrame:
    """Join `rows` to a dimension with one row per join key, which may itself be a chain of such joins."""
    keys = [on] if isinstance(on, str) else list(on)
    strategy = choose_join_strategy(dimension)
    if spread_by and strategy != BROADCAST:
        rows, dimension, keys = salt_hot_keys(rows, dimension, keys, spread_by)
    joined = rows.join(with_join_hint(dimension, strategy), keys, how)
    return joined.drop(SALT_COLUMN) if SALT_COLUMN in keys else joined


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join like `join_dimension`, for a right side that was just aggregated by the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    would reuse its own partitioning instead, so it is rebalanced first. Its size is estimated as
    the size of its input.
    """
    strategy = choose_join_strategy(summary)
    return rows.join(
        with_join_hint(
            summary if strategy == BROADCAST else summary.hint("rebalance"), strategy
        ),
        on,
        how,
    )


def allow_skew_split(joined: DataFrame) -> DataFrame:
    """Rebalance a large join result so that a subsequent groupBy on the join key does not block AQE skew splitting."""
    return joined if is_broadcastable(joined) else joined.hint("rebalance")


def build_bitmap_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a bitmap with one bit set per hash, in at most `BITMAP_FILTER_WORDS` rows so it can always be broadcast."""
    word_index, bit_mask = _bitmap_position(key_hash)
    return rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def probe_bitmap_filter(
    rows: DataFrame, bitmap: DataFrame, key_hash: Column, flag_col: str
) -> DataFrame:
    """Add `flag_col` without a shuffle: true for every hash in the bitmap, with more false positives as it fills."""
    word_index, bit_mask = _bitmap_position(key_hash)
    is_set = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined.withColumn(flag_col, is_set).drop("_word", "_bits")


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), BITMAP_FILTER_WORDS), bit_mask
