"""Salted joins for skewed data, where a single key may account for a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import (
    with_join_hint,
    is_broadcastable,
    choose_join_strategy,
    get_shuffle_partitions,
)

ROWS_PER_SALT = 128
HOT_GROUPS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread: Column,
    size: str | DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, salting hot keys with a hash of `spread`.

    `size` supplies row counts per key, as a column of `lookup_df` or a DataFrame; if omitted, they are computed.
    Only the hot key list is broadcast without a size check. It is capped at four keys per shuffle partition,
    so any key excluded by the cap fills less than a quarter of an average partition.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    num_partitions = get_shuffle_partitions(df)
    if isinstance(size, str):
        size = lookup_df.select(key, size)
    counts_df = df.groupBy(key).count() if size is None else size.toDF(key, "count")
    largest_df = counts_df.where(F.col("count") > ROWS_PER_SALT).orderBy(
        F.desc("count")
    )
    required_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(8 * num_partitions)
    ).alias("_salts")
    hot_keys_df = F.broadcast(
        materialize(
            largest_df.limit(HOT_GROUPS_PER_PARTITION * num_partitions).select(
                key, required_salts
            )
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        df.join(hot_keys_df, key, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(spread), num_salts))
        .drop("_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        with_join_hint(replicated_df.drop("_salts"), choose_join_strategy(lookup_df)),
        [key, "_salt"],
        how,
    ).drop("_salt")
