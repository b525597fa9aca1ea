import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cardhouse.llm.exact_dedup import (
    SnapshotStore,
    drop_exact_duplicates,
    exact_duplicates,
)
from cardhouse.llm.exact_dedup.fuse_filter import FuseFilter
from tests.llm.support import documents, generate_text
from tests.support.rows import in_order, collect_rows


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return in_order(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 500_000), [size]
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:3]]))
    assert fuse_filter.contains(keys).all()
    assert fuse_filter.contains(absent_keys).mean() < 3 / 65_536
    assert size < 100_000 or fuse_filter.fingerprints.nbytes * 8 < 20 * size


def test_edge_cases_match_brute_force_across_snapshots(spark, as_if_large):
    rng = random.Random(2)
    separators = ["", " ", "\t\r\n", "\x0b"]
    rows = [
        (n, generate_text(rng.randrange(90), 4).replace(" ", rng.choice(separators)))
        for n in range(200)
    ]
    rows += [(n, "a third of all rows") for n in range(200, 400)]
    rows += [
        (500, None),
        (501, ""),
        (502, " "),
        (None, "tie"),
        (503, "tie"),
        (505, "ti\N{NO-BREAK SPACE}e"),
    ]
    rows += [
        (504, "same"),
        (504, "same"),
        (506, "long " * 200_000),
        (507, "long " * 200_000 + "!"),
        (None, None),
    ]
    assert collect_rows(
        exact_duplicates(documents(spark, rows), batches=3)
    ) == brute_force_exact_dedup(rows)


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark):
    retained = [
        (2, "a  b"),
        (3, "same"),
        (4, "o n e id"),
        (6, " "),
        (None, "nameless  and longest"),
        (8, "alone"),
    ]
    duplicates = [
        (1, "a b"),
        (3, "same"),
        (4, "one id"),
        (5, None),
        (None, "ab"),
        (7, "nameless and longest"),
    ]
    docs = documents(
        spark,
        [(*row, "clash", "clash") for row in duplicates + retained],
        row="string",
        rank="string",
    )
    assert collect_rows(drop_exact_duplicates(docs)) == in_order(
        (*row, "clash", "clash") for row in retained
    )


def test_reopened_store_links_duplicates_to_their_first_snapshot(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).add(
        documents(spark, [(1, "a b"), (2, "other")])
    )
    store = SnapshotStore(spark, str(tmp_path))
    store.add(documents(spark, [(3, "a  b"), (4, "ab"), (5, "new")]))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / store.snapshots()[1].name / "origins")),
        "origin",
    ) == [(0,)]
    assert collect_rows(
        store.duplicates(), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (5, 5, 1, True),
    ]
