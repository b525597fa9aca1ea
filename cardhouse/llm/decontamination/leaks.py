"""Scan documents for benchmark leaks, broadcasting the benchmark in size-bounded blocks."""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import (
    apply_decisions,
    row_key,
    struct_of,
    text_or_empty,
    unused_column_name,
)
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.llm.decontamination.search import BenchmarkIndex, LeakRule
from cardhouse.operators.joins import union_all
from cardhouse.runtime.scratch import materialize

BLOCK_CHARS = 500_000


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a sorted `leaks` array with fields `item_id`, `start` and `end` (in code points), and `similarity`.

    `benchmark_df` must have `item_id` and `text` columns. It is broadcast in blocks of about `block_chars`
    characters, each requiring one scan of the documents. The block size does not affect the result.

    Null or empty documents have no leaks, and items that are null or shorter than one shingle never
    match. Each item is listed once per document, regardless of duplicates in either table. See the
    `cardhouse.llm` docstring for how duplicate documents, long texts, empty tables and other columns are handled.
    """
    return _with_leaks(docs_df, "leaks", benchmark_df, rule, block_chars)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, leaving the rest unchanged."""
    leaks_col = unused_column_name(docs_df)
    return (
        _with_leaks(docs_df, leaks_col, benchmark_df, rule, block_chars)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs_df: DataFrame,
    leaks_col: str,
    benchmark_df: DataFrame,
    rule: LeakRule,
    block_chars: int,
) -> DataFrame:
    """Add `leaks_col`. The first block is searched inline; for later blocks, only matches are materialized and joined back."""

    def merge_leaks(extra_matches: Column) -> Column:
        return struct_of(
            {
                leaks_col: F.concat(
                    leaks_col, F.coalesce(extra_matches["leaks"], F.array())
                )
            }
        )

    leak_exprs = (
        _find_block_leaks(benchmark_df, block, rule)
        for block in _iter_benchmark_blocks(benchmark_df, block_chars)
    )
    result_df = docs_df.withColumn(leaks_col, next(leak_exprs))
    match_dfs = [
        materialize(
            docs_df.select(row_key().alias("row"), F.explode(expr).alias("leak"))
        )
        for expr in leak_exprs
    ]
    if match_dfs:
        extra_matches_df = materialize(
            union_all(match_dfs)
            .groupBy("row")
            .agg(F.collect_set("leak").alias("leaks"))
        )
        result_df = apply_decisions(result_df, extra_matches_df, merge_leaks)
    return result_df.withColumn(leaks_col, F.sort_array(leaks_col))


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[object, str]]]:
    """Yield at least one block of items, fetching one partition at a time. Texts with the same ID share a block."""
    items_df = (
        benchmark_df.select("item_id", "text")
        .dropna(subset="text")
        .distinct()
        .orderBy("item_id", "text")
    )
    block, num_chars = [], 0
    for _, group in itertools.groupby(
        items_df.toLocalIterator(), lambda item: item.item_id
    ):
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
        for item in group:
            block.append(tuple(item))
            num_chars += len(item.text)
    yield block


def _find_block_leaks(
    benchmark_df: DataFrame, block: list[tuple[object, str]], rule: LeakRule
) -> Column:
    spark = benchmark_df.sparkSession
    leak_schema = f"struct<item_id: {dict(benchmark_df.dtypes)['item_id']}, start: long, end: long, similarity: double>"
    broadcast_index = spark.sparkContext.broadcast(BenchmarkIndex(block, rule))
    return make_text_udf(
        spark, f"array<{leak_schema}>", lambda texts: broadcast_index.value.leaks(texts)
    )(text_or_empty())
