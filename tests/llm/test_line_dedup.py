import random
from collections import defaultdict

import pytest

from cardhouse.llm.common.documents import WHITESPACE_CHARS
from cardhouse.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from tests.llm.support import documents, generate_text
from tests.support.rows import in_order, collect_rows

FOOTER = "All rights reserved by nobody"


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(WHITESPACE_CHARS).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return in_order(result)


def test_line_shared_by_three_documents_is_kept_only_in_highest_doc_id(spark):
    rows = [
        (1, f"one\n{FOOTER}"),
        (2, f"\t{FOOTER.upper()} \r\ntwo\n{FOOTER}"),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    assert collect_rows(dedup_lines(documents(spark, rows), batches=1)) == [
        (1, "one", 2, 1),
        (2, "two", 3, 2),
        (3, f"{FOOTER}\n{FOOTER}", 2, 0),
    ]


@pytest.mark.parametrize("batches", [3, 5])
def test_matches_brute_force_on_edge_cases_for_any_batch_count(
    spark, as_if_large, batches
):
    rng = random.Random(1)
    lines = [generate_text(n, rng.randint(2, 8)) for n in range(150)] + [
        "",
        "É" * 20,
        "é" * 20,
        "x" * 19,
        " " + FOOTER,
    ]
    rows = [
        (n, "\n".join([FOOTER, *rng.choices(lines, k=rng.randint(0, 4))]))
        for n in range(300)
    ]
    below_threshold_line = generate_text("twice", 9)
    rows += [
        (400, None),
        (401, ""),
        (None, FOOTER),
        (402, below_threshold_line),
        (402, below_threshold_line),
        (403, below_threshold_line),
    ]
    rows += [rows[0], (-1, f"{FOOTER}\nshort\n" * 30_000)]
    assert collect_rows(
        dedup_lines(documents(spark, rows), batches=batches)
    ) == brute_force_line_dedup(rows)


def test_index_compacts_runs_by_level_and_skips_known_boilerplate(
    spark, tmp_path, as_if_large
):
    for batch in range(3):
        rows = [
            (100 - 3 * batch - n, f"{FOOTER}\n{generate_text((batch, n), 9)}")
            for n in range(3)
        ]
        index = LineIndex(spark, str(tmp_path), fanout=2)
        index.add(hash_lines(documents(spark, rows)))
    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (1, 0, 1),
        (0, 2, 2),
    ]
    assert [
        spark.read.parquet(str(tmp_path / run.name)).count() for run in index.runs()
    ] == [7, 3]
    assert collect_rows(index.boilerplate(), "keeper") == [(100,)]
