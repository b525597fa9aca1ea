"""Split text into segments so that identical windows get the same anchor regardless of position.

A window's anchor is its minimizer: the minimum hash over its substrings of length `anchor_bytes`. A
segment covers consecutive windows with the same anchor, so each window belongs to exactly one segment.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from cardhouse.llm.common.hashing import GOLDEN_RATIO_64, mix

WORD_BYTES = 8
WINDOW_BATCH_SIZE = 1 << 16


class Segment(NamedTuple):
    start: int
    length: int
    anchor: int
    digest: int
    periodic: bool


def split_into_segments(
    text: bytes, window: int, anchor_bytes: int
) -> Iterator[Segment]:
    """Yield the segments of a text. Only `periodic` segments can contain the same window twice."""
    hashes_per_window = window - anchor_bytes + 1
    for offset in range(0, len(text) - window + 1, WINDOW_BATCH_SIZE):
        block = text[offset : offset + WINDOW_BATCH_SIZE + window - 1]
        anchors = _widen_windows(
            _rolling_hashes(block, anchor_bytes), 1, hashes_per_window, np.minimum
        ).view(np.int64)
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for run_start, run_end, anchor in zip(
            run_starts, [*run_starts[1:], len(anchors)], anchors[run_starts].tolist()
        ):
            for start in range(run_start, run_end, hashes_per_window):
                n_windows = min(hashes_per_window, run_end - start)
                segment = block[start : start + n_windows + window - 1]
                periodic = segment.find(segment[n_windows - 1 : window], n_windows) >= 0
                yield Segment(
                    offset + start,
                    len(segment),
                    anchor,
                    xxhash.xxh3_64_intdigest(segment) >> 1,
                    periodic,
                )


def _rolling_hashes(block: bytes, width: int) -> np.ndarray:
    words = np.ndarray(len(block) - WORD_BYTES + 1, "<u8", block, strides=1).copy()
    return mix(
        _widen_windows(
            words,
            WORD_BYTES,
            width,
            lambda left, right: (left ^ left >> 29) * GOLDEN_RATIO_64 + right,
        )
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
