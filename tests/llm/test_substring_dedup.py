from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardhouse.llm.substring_dedup import remove_repeats
from cardhouse.llm.substring_dedup.run_length_index import RunLengthIndex
from cardhouse.llm.substring_dedup.segments import split_into_segments
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support.rows import in_order, collect_rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00a\xff"), min_size=1, max_size=60
).map(bytes)


def sliding_windows(text: bytes, width: int) -> list[bytes]:
    return [text[start : start + width] for start in range(len(text) - width + 1)]


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, width)
    )
    result = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, width)):
            if counts[window] > 1:
                removal_mask[start : start + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                retained_bytes,
                len(text),
                sum(removal_mask),
                (b"\0" + removal_mask).count(b"\0\1"),
            )
        )
    return in_order(result)


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5))
def test_matching_statistics_return_longest_repeat_length_at_each_offset(passages):
    counts = Counter(
        window
        for passage in passages
        for width in range(1, 61)
        for window in sliding_windows(passage, width)
    )
    expected = [
        [
            sum(counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
            for start in range(len(text))
        ]
        for text in passages
    ]
    assert [
        lengths.tolist()
        for lengths in RunLengthIndex.build(passages).matching_statistics()
    ] == expected


def test_duplicate_passages_add_few_index_runs():
    passage = generate_text(1, 200).encode()
    single_copy_runs, multi_copy_runs = (
        len(RunLengthIndex.build([passage] * copies).run_starts) for copies in (1, 50)
    )
    assert multi_copy_runs <= single_copy_runs + 50


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 9), st.integers(8, 16))
def test_equal_windows_share_an_anchor_and_each_belongs_to_one_segment(
    pattern, repeats, anchor_bytes
):
    text = pattern * repeats
    anchors = {}
    covered_windows = []
    for segment in split_into_segments(text, 16, anchor_bytes):
        segment_windows = sliding_windows(
            text[segment.start : segment.start + segment.length], 16
        )
        covered_windows += segment_windows
        assert all(
            anchors.setdefault(window, segment.anchor) == segment.anchor
            for window in segment_windows
        )
        assert segment.periodic or len(set(segment_windows)) == len(segment_windows)
    assert covered_windows == sliding_windows(text, 16)


@pytest.mark.parametrize(("width", "group_bytes"), [(400, 1 << 20), (48, 300)])
def test_matches_brute_force_on_edge_cases_including_split_anchor_groups(
    spark, as_if_large, width, group_bytes
):
    passage = generate_text("passage", 150)
    rows = [
        (
            n,
            f"{generate_text(n, n % 40)} {replace_random_words(passage, n, n % 2)} {generate_text(-n, 20, 'cc')}",
        )
        for n in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, generate_text("nameless", 90) * 2),
        (202, generate_text(202, 99)),
        (202, generate_text(202, 99)),
    ]
    rows += [
        (203, "a" * width),
        (204, "b" * (width + 1)),
        (205, "éx" * 3000),
        (206, generate_text("long", 15_000) + passage),
    ]
    exact_width_text = generate_text("exact", 200)[:width]
    short_text = generate_text("short", 200)[: width - 1]
    rows += [
        (207, f"<{exact_width_text}>{short_text}>"),
        (208, f"[{exact_width_text}]{short_text}]"),
    ]
    rows += [
        (209, exact_width_text[: width // 2]),
        (210, exact_width_text[width // 2 :]),
    ]
    result_df = remove_repeats(documents(spark, rows), width, group_bytes)
    result_df = result_df.selectExpr(
        "doc_id", "kept", "n_bytes", "n_removed", "size(removed)"
    )
    assert collect_rows(result_df) == brute_force_substring_dedup(rows, width)
