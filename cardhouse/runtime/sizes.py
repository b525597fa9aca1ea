"""Size estimates that determine whether data can be broadcast, hash joined or processed by a single task."""

from pyspark.sql import DataFrame

# Maximum on-disk bytes per shuffle partition for the build side of a hash join; the hash table cannot spill.
HASHED_BYTES_PER_PARTITION = 16 << 20
BROADCAST = "broadcast"
# Approximate ratio of in-memory to on-disk size for string data during a sort or aggregation.
UNPACKED = 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the smaller of Spark's size estimate for `rows` and the total size of its source tables.

    Spark estimates a join as the product of its sides, although a chain of many-to-one joins has no
    more rows than its first table. Inputs of unknown size, such as JDBC tables, are treated as very large.
    """
    plan_size, *table_sizes = _get_plan_sizes(rows)
    return min(plan_size, sum(table_sizes))


def is_broadcastable(rows: DataFrame, copies: int = 1) -> bool:
    """Whether so many `copies` of the rows stay within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) * copies <= _get_broadcast_threshold(rows)


def joins_large_tables(rows: DataFrame) -> bool:
    """Return whether multiple source tables of `rows` are too large to broadcast, so joining them needs a shuffle."""
    threshold = _get_broadcast_threshold(rows)
    return sum(size > threshold for size in _get_plan_sizes(rows)[1:]) > 1


def choose_join_strategy(lookup_df: DataFrame, copies: int = 1) -> str | None:
    """Return the cheapest safe join hint for a right side without key skew, or None to let Spark choose."""
    if is_broadcastable(lookup_df, copies):
        return BROADCAST
    bytes_per_partition = (
        estimate_size_bytes(lookup_df) * copies / get_shuffle_partitions(lookup_df)
    )
    return "shuffle_hash" if bytes_per_partition <= HASHED_BYTES_PER_PARTITION else None


def with_join_hint(lookup_df: DataFrame, strategy: str | None) -> DataFrame:
    return lookup_df.hint(strategy) if strategy else lookup_df


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_plan_sizes(rows: DataFrame) -> list[int]:
    """Return the estimated bytes, as in `explain("cost")`, of the plan root followed by each leaf relation."""
    plan = rows._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    return [
        int(str(node.stats().sizeInBytes()))
        for node in (plan, *map(leaves.apply, range(leaves.size())))
    ]


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
