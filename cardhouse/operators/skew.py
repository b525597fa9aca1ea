"""Sample-based hot key detection and salting to spread skewed keys across tasks.

Keys are identified by hash. Sampling only affects partitioning, never the results.
"""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.runtime.sizes import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_size_bytes,
)

SALT_COLUMN = "_salt"
# A key is salted if it holds at least 1/N of the rows, which also bounds the number of hot keys.
HOT_KEY_SHARE_DIVISOR = 100
MAX_STRIDE = 1000


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def is_among(expression: str, hashes: Collection[int]) -> Column:
    return F.expr(
        f"{expression} IN ({', '.join(f'{hash_value}L' for hash_value in hashes)})"
    )


def sample_by_id(stride: int, rows: DataFrame, row_id: str) -> DataFrame:
    """Sample rows by id hash. Unlike `DataFrame.sample`, this filter is pushed down through upstream joins."""
    return rows.where(f"pmod(xxhash64({row_id}), {stride}) = 0")


class SaltingStrategy:
    """Detects the hot keys of a DataFrame so they can be salted by its `row_id` column.

    All `key_sets` are profiled from a single sample on first use. When built on rows read directly
    from storage, the strategy can be reused for every downstream join on those rows.
    """

    def __init__(self, rows: DataFrame, row_id: str, *key_sets: Sequence[str]):
        self._rows = rows
        self.row_id = row_id
        self._hashes = [key_hash(keys) for keys in key_sets]

    def hot_keys(self, keys: Sequence[str]) -> list[int]:
        """Return the hashes of the keys to salt, or an empty list if the input fits in one task."""
        return [
            key
            for key_set_index, key in self._measured
            if key_set_index == self._hashes.index(key_hash(keys))
        ]

    @cached_property
    def _measured(self) -> list[tuple[int, int]]:
        if is_broadcastable(self._rows):
            return []
        sample = sample_by_id(
            min(1 + (estimate_size_bytes(self._rows) >> 18), MAX_STRIDE),
            self._rows,
            self.row_id,
        )
        hashed = sample.selectExpr(
            f"posexplode(array({', '.join(self._hashes)}))"
        ).selectExpr("struct(*) AS key")
        max_hot_keys = HOT_KEY_SHARE_DIVISOR * len(self._hashes)
        counts = dict(
            hashed.rollup("key").count().orderBy(F.desc("count")).head(max_hot_keys + 1)
        )
        total = counts.pop(None, 0)
        return [key for key, count in counts.items() if count * max_hot_keys >= total]


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | SaltingStrategy,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, with `SALT_COLUMN` added if any key is hot.

    The salt is derived from the row id, so task retries are deterministic. Hot lookup rows are replicated per salt.
    """
    strategy = (
        SaltingStrategy(rows, spread_by, keys)
        if isinstance(spread_by, str)
        else spread_by
    )
    hot_hashes = strategy.hot_keys(keys)
    if not hot_hashes:
        return rows, lookup, list(keys)
    num_salts = F.when(
        is_among(key_hash(keys), hot_hashes), 8 * get_shuffle_partitions(rows)
    ).otherwise(1)
    return (
        rows.withColumn(SALT_COLUMN, F.pmod(F.hash(strategy.row_id), num_salts)),
        lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, SALT_COLUMN],
    )
