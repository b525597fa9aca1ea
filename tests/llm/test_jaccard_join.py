import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardhouse.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from cardhouse.llm.jaccard_join.pairs import hamming_bound
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support.rows import in_order, collect_rows, collect_values


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def links(rows: list[tuple], similarity: Similarity) -> list[tuple[int, int]]:
    shingle_sets = enumerate(shingles(text, similarity.width) for _, text in rows)
    pairs = itertools.combinations(shingle_sets, 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def brute_force_jaccard_clusters(
    rows: list[tuple], similarity: Similarity
) -> list[tuple]:
    labels = list(range(len(rows)))
    for i, j in links(rows, similarity):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_ids = dict(sorted(labeled_ids, reverse=True))
    sizes = (len(shingles(text, similarity.width)) for _, text in rows)
    return in_order(
        (doc_id, size, min_ids.get(label))
        for (doc_id, _), size, label in zip(rows, sizes, labels)
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(4)
    words = generate_text("chain", 400).split()
    texts = [
        replace_random_words(generate_text("hot", 120), n, n % 5) for n in range(160)
    ]
    texts += [" ".join(words[start : start + 80]) for start in range(0, 200, 5)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(80)]
    texts += [
        f"{generate_text(n, 10)} {generate_text('shared', 60)}" for n in range(20)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 3))
def test_suffix_filter_never_overestimates_hamming_distance(left, right, depth):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        hamming_bound(*arrays, depth) <= hamming_bound(*arrays, 9) == len(left ^ right)
    )


@pytest.mark.parametrize(
    ("similarity", "probe_growth"), [(Similarity(4, 85), 1024), (Similarity(5, 80), 8)]
)
def test_clusters_match_brute_force_on_edge_cases(
    spark, as_if_large, similarity, probe_growth
):
    long_text = generate_text("long", 30_000)
    boundary_words = generate_text("boundary", 23).split()
    rows = [
        *make_corpus(),
        (900, None),
        (901, ""),
        (902, " \t"),
        (903, "Two WORDS"),
        (None, "two\nwords"),
        (None, "alone"),
    ]
    rows += [
        (904, "É"),
        (905, "é"),
        (906, "same"),
        (906, "same"),
        (907, long_text),
        (908, replace_random_words(long_text, 0, 100)),
    ]
    rows += [
        (909, " ".join(boundary_words)),
        (910, " ".join(boundary_words[:20])),
        (911, " ".join(boundary_words[4:])),
    ]
    clusters_df = near_duplicate_groups(
        documents(spark, rows), similarity, probe_growth
    )
    assert collect_rows(clusters_df) == brute_force_jaccard_clusters(rows, similarity)


def test_similar_pairs_lists_each_pair_of_distinct_shingle_sets_once(spark):
    rows = make_corpus()
    similarity = Similarity(3, 70)
    first_id_by_shingles = {}
    representative = {
        i: first_id_by_shingles.setdefault(shingles(text, 3), i) for i, text in rows
    }
    pairs_df, members_df = similar_pairs(documents(spark, rows), similarity)
    assert collect_rows(members_df) == list(representative.items())
    expected = [
        (i, j)
        for i, j in links(rows, similarity)
        if (representative[i], representative[j]) == (i, j)
    ]
    assert collect_rows(pairs_df, "first_id", "second_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        *[(3, replace_random_words(text, 1, 1))] * 2,
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    assert collect_values(drop_near_duplicates(documents(spark, rows)), "doc_id") == [
        3,
        7,
        8,
        9,
    ]
