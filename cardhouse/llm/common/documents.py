"""Helpers for keying document rows and joining per-document results back to them."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import with_join_hint, choose_join_strategy

# ASCII whitespace characters used as word delimiters.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def has_words(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def row_key() -> Column:
    """Build a non-null row key from the document ID and a hash of its text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only the `row` key and `text` to avoid name collisions with other columns."""
    return docs_df.select(row_key().alias("row"), text_or_empty().alias("text"))


def unused_column_name(df: DataFrame) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct expression once and flatten its fields into top-level columns."""
    temp_col = unused_column_name(df)
    nested_df = df.withColumn(temp_col, struct_expr)
    return nested_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def apply_decisions(
    df: DataFrame,
    decisions_df: DataFrame,
    result_fn: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left-join decisions and add the fields of `result_fn(decision)`. Unmatched rows get a null decision.

    `decisions_df` must be materialized and unique on its `row` key. If it is small enough to broadcast,
    the texts are not shuffled. Otherwise they are shuffled once.
    """
    temp_col = unused_column_name(df)
    lookup_df = with_join_hint(
        decisions_df.select(F.struct("*").alias(temp_col)),
        choose_join_strategy(decisions_df),
    )
    joined_df = df.join(
        lookup_df, (row_key() if key is None else key) == F.col(temp_col)["row"], "left"
    )
    return with_struct_fields(joined_df, result_fn(F.col(temp_col))).drop(temp_col)


def keep_representatives(
    docs_df: DataFrame, members_df: DataFrame, key: Column
) -> DataFrame:
    """Deduplicate documents, keeping each group's representative and all ungrouped documents.

    `members_df` has the `row` key of each grouped document and a `leads` flag marking representatives.
    If several documents share a representative's key, one with the longest text is kept. Only keys with
    rows to drop are joined back, which avoids shuffling the texts when there are few such keys.
    """
    counts_df = members_df.groupBy("row").agg(
        F.bool_or("leads").alias("leads"), F.count("*").alias("count")
    )
    duplicates_df = materialize(counts_df.where("NOT leads OR count > 1"))
    temp_col = unused_column_name(docs_df)

    def filter_by_keys(df: DataFrame, how: str) -> DataFrame:
        keys_df = with_join_hint(
            df.select(F.col("row").alias(temp_col)), choose_join_strategy(df)
        )
        return docs_df.join(keys_df, key == F.col(temp_col), how)

    if duplicates_df.where("leads").isEmpty():
        return filter_by_keys(duplicates_df, "anti")
    rank = F.struct(F.length("text"), "text").alias("rank")
    tied_df = filter_by_keys(duplicates_df.where("leads"), "semi").select(
        key.alias("row"), rank, F.struct("*").alias("document")
    )
    longest_df = tied_df.groupBy("row").agg(
        F.max_by("document", "rank").alias("document")
    )
    return filter_by_keys(duplicates_df, "anti").union(longest_df.select("document.*"))


def struct_of(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most `max_rows` rows deterministically by hashing `key_cols`."""
    sample_hash = F.xxhash64(F.lit("sample"), *key_cols)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
