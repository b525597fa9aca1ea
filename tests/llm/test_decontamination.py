import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardhouse.llm.decontamination import LeakRule, decontaminate, find_leaks
from cardhouse.llm.decontamination.search import BenchmarkIndex
from cardhouse.llm.decontamination.simhash import HammingIndex, WindowFingerprints
from cardhouse.runtime.scratch import get_scratch_root
from tests.llm.support import documents, replace_random_words, generate_text, table
from tests.support.rows import collect_rows, collect_values

ITEMS = [(n, generate_text(("item", n), 14 + 3 * n)) for n in range(40)]


def weighted_containment(item: str, text: str) -> float:
    item_shingles, text_shingles = (
        {*zip(*(words.split()[n:] for n in range(5)))} for words in (item, text)
    )
    return sum(len("".join(s)) for s in item_shingles & text_shingles) / sum(
        len("".join(s)) for s in item_shingles
    )


@pytest.mark.parametrize("width", [1, 12, 85, 300])
def test_sliding_fingerprints_match_brute_force_simhash(width):
    rng = np.random.default_rng(width)
    hashes = rng.integers(0, 2**64, 900, np.uint64)
    lengths = rng.integers(1, 9, 900)
    signs = np.where(np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), 1, -1)
    weighted_signs = signs * np.where(lengths > 3, 3, 1)[:, None]
    window_bits = (
        weighted_signs[start : start + width].sum(axis=0) > 0
        for start in range(901 - width)
    )
    expected = [np.packbits(bits).view(np.uint64)[0] for bits in window_bits]
    assert (
        WindowFingerprints(hashes, lengths, width).of_width(width).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)]
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(9000)
    ]
    pairs = itertools.product(enumerate(probes), enumerate(indexed))
    expected = {
        (i, j)
        for (i, probe), (j, fingerprint) in pairs
        if (probe ^ fingerprint).bit_count() <= radius
    }
    assert (
        HammingIndex(np.array(indexed, np.uint64), radius).neighbours(
            np.array(probes, np.uint64)
        )
        == expected
    )


def test_recall_of_edited_items_against_brute_force():
    texts = [
        f"{generate_text(n, 50)} {replace_random_words(ITEMS[n % 40][1], n, 1 + n % 3)} {generate_text(-n, 50)}"
        for n in range(600)
    ]
    expected = {
        (n, n % 40)
        for n, text in enumerate(texts)
        if weighted_containment(ITEMS[n % 40][1], text) >= 0.8
    }
    actual = {
        (n, leak.item_id)
        for n, leaks in enumerate(BenchmarkIndex(ITEMS, LeakRule()).leaks(texts))
        for leak in leaks
    }
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 300


def test_recall_of_truncated_items_against_brute_force():
    truncated = [
        (n, " ".join(item.split()[:-num_removed]))
        for n, item in ITEMS
        for num_removed in range(1, 12)
    ]
    expected = {
        (i, n)
        for i, (n, text) in enumerate(truncated)
        if weighted_containment(ITEMS[n][1], text) >= 0.8
    }
    leaks_per_text = BenchmarkIndex(ITEMS, LeakRule()).leaks(
        [text for _, text in truncated]
    )
    actual = {
        (i, leak.item_id) for i, leaks in enumerate(leaks_per_text) for leak in leaks
    }
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 300


@pytest.mark.parametrize("block_chars", [8000, 10**6])
def test_edge_case_leaks_are_independent_of_block_size(spark, block_chars):
    first = ITEMS[0][1]
    last = ITEMS[39][1]
    question = generate_text("question", 20)
    long_text = generate_text("long", 40_000)
    items = [
        *ITEMS,
        ITEMS[0],
        (50, None),
        (51, ""),
        (52, "too short"),
        (None, f"{question}\n{generate_text('answer', 30)}"),
    ]
    benchmark_df = table(spark, items, item_id="int64", text="string")
    reformatted = first.upper().replace(" ", ",\n")
    rows = [
        (1, None),
        (2, ""),
        (3, f"too short {long_text}"),
        (4, f"é {reformatted}"),
        (5, f"{long_text} {last} {first} {first}"),
    ]
    docs = documents(spark, [*rows, (None, question), (None, question)])
    leaks_df = find_leaks(docs, benchmark_df, block_chars=block_chars).selectExpr(
        "doc_id", "inline(leaks)"
    )
    last_item_end = len(long_text) + 1 + len(last)
    assert collect_rows(leaks_df) == [
        (4, 0, 2, 2 + len(reformatted), 1.0),
        (5, 0, last_item_end + 1, last_item_end + 1 + len(first), 1.0),
        (5, 39, len(long_text) + 1, last_item_end, 1.0),
        *[(None, None, 0, len(question), 1.0)] * 2,
    ]
    assert collect_values(
        decontaminate(docs, benchmark_df, block_chars=block_chars), "doc_id"
    ) == [1, 2, 3]


def test_multi_block_benchmark_does_not_materialize_text_column(spark):
    scratch_root = Path(get_scratch_root(spark))
    existing_dirs = set(scratch_root.glob("rows-*"))
    benchmark_df = table(spark, ITEMS, item_id="int64", text="string")
    clean_df = decontaminate(
        documents(spark, [*ITEMS, (99, generate_text("clean", 50))]),
        benchmark_df,
        block_chars=5000,
    )
    assert collect_values(clean_df, "doc_id") == [99]
    new_files = [
        path
        for folder in set(scratch_root.glob("rows-*")) - existing_dirs
        for path in folder.glob("*.parquet")
    ]
    assert new_files and not any(
        "text" in pq.read_schema(path).names for path in new_files
    )


def test_empty_benchmark_keeps_all_documents(spark):
    benchmark_df = table(spark, [], item_id="string", text="string")
    assert decontaminate(documents(spark, ITEMS), benchmark_df).count() == len(ITEMS)
