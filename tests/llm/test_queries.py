"""Test the queries on the sample corpus, empty tables, and tables whose extra columns have colliding names."""

import hashlib
import html
import inspect
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardhouse.llm import queries, sql
from tests.llm.support import write_corpus
from tests.support.rows import in_order

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
]


def run_all_queries(spark, corpus_dir) -> dict:
    """Run the queries concurrently, since a single query leaves most cores idle.

    Return one future per query so that any failure is raised in that query's own test.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, str(corpus_dir)).toArrow(), query
            )
            for query in QUERIES
        }


def to_sorted_rows(result: pa.Table) -> list[tuple]:
    return in_order(row.values() for row in result.to_pylist())


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def on_sample(spark, sample):
    return run_all_queries(spark, sample)


@pytest.fixture(scope="module")
def beside_input(on_sample, sample):
    def join_with_input(
        query, table: str = "documents", join_key: str = "doc_id"
    ) -> list[dict]:
        results = {row[join_key]: row for row in on_sample[query].result().to_pylist()}
        return [
            row | results[row[join_key]]
            for row in pq.read_table(sample / f"{table}.parquet").to_pylist()
        ]

    return join_with_input


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return run_all_queries(spark, write_corpus(tmp_path_factory.mktemp("empty"), []))


@pytest.fixture(scope="module")
def on_odd_tables(spark, tmp_path_factory):
    rows = [
        (None, None, None, None),
        (1, "", "aa", "s"),
        *[(2, "some words " * 60, "aa", "s")] * 2,
    ]
    return run_all_queries(spark, write_corpus(tmp_path_factory.mktemp("odd"), rows))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(on_empty_tables, on_sample, query):
    assert on_empty_tables[query].result().shape == (
        0,
        on_sample[query].result().num_columns,
    )


@pytest.mark.parametrize("query", QUERIES)
def test_preserves_row_count_with_nulls_duplicates_and_colliding_columns(
    on_odd_tables, on_sample, query
):
    result = on_odd_tables[query].result()
    assert (
        result.num_rows == 4
        and result.schema.types == on_sample[query].result().schema.types
    )
    assert "clash" not in str(result.to_pylist())


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.exact_dedup, queries.jaccard_join]
)
def test_exact_query_matches_reference_sql(on_sample, sample, query):
    with duckdb.connect() as conn:
        conn.read_parquet(str(sample / "documents.parquet")).create_view("documents")
        expected = conn.sql(getattr(sql, query.__name__.upper()))
        assert on_sample[query].result().column_names == expected.columns
        assert to_sorted_rows(on_sample[query].result()) == in_order(
            expected.fetchall()
        )


def test_html_extraction_returns_article_text(beside_input):
    for page in beside_input(queries.html_extraction, "pages", "page_id"):
        blocks = re.split(
            "</?h1>|</?p>|<br>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert page["text"] == "\n".join(filter(None, lines)) and page[
            "n_chars"
        ] == len(page["text"])


def test_decontamination_flags_documents_containing_benchmark_items(
    beside_input, sample
):
    benchmark_items = [
        " ".join(text.lower().split())
        for text in pq.read_table(sample / "benchmark.parquet")["text"].to_pylist()
    ]
    for row in beside_input(queries.decontamination):
        text = " ".join(row["text"].lower().split())
        assert row["contaminated"] == any(item in text for item in benchmark_items)


def test_substring_dedup_removes_only_duplicate_byte_spans(beside_input):
    rows = beside_input(queries.substring_dedup)
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[start : start + 400])
        for text in texts
        for start in range(len(text) - 399)
    )
    assert any(row["n_removed"] for row in rows)
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in (
            start
            for start in range(len(text) - 399)
            if window_counts[hash(text[start : start + 400])] > 1
        ):
            removal_mask[start : start + 400] = b"x" * 400
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        assert (row["n_bytes"], row["n_removed"]) == (
            len(text),
            len(text) - len(retained_bytes),
        )
        assert row["n_spans"] == len(re.findall(b"x+", removal_mask))
        assert row["kept_sha256"] == hashlib.sha256(retained_bytes).hexdigest()


def test_language_id_is_accurate_on_held_out_documents(beside_input):
    rows = beside_input(queries.language_id)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_toxicity_has_high_precision_and_recall_on_held_out_documents(beside_input):
    outcomes = [
        (row["toxic"], row["predicted"])
        for row in beside_input(queries.toxicity, "labels")
        if row["held_out"]
    ]
    assert outcomes.count((1, 1)) >= 4 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1)), 1
    )


def test_each_source_is_within_half_a_document_of_its_target_size(on_sample):
    mixed_df = on_sample[queries.source_mixing].result().to_pandas()
    source_stats_df = mixed_df.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats_df["target"].sum() == pytest.approx(
        1.5 * mixed_df["size"].sum()
    )
    assert (
        (source_stats_df["taken"] - source_stats_df["target"]).abs()
        <= source_stats_df["size"] / 2
    ).all()
    assert (mixed_df["taken"] <= 2 * mixed_df["size"]).all()
