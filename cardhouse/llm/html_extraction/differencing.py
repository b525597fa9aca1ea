"""Detect site template lines by aligning each page with its neighbours."""

import os
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Witnesses:
    """Thresholds for how many neighbouring pages must share a line before it is removed.

    A page is compared with up to `reach` pages on either side on the same host, ordered by path. A line is
    removed if it aligns with each of the closest `nearest` pages, or with all of them if there are fewer.
    Because articles can quote each other, a paragraph inside article markup is removed only if at least
    `for_prose` pages are compared and all of them contain it.
    """

    reach: int = 6
    nearest: int = 3
    for_prose: int = 6


def find_template_lines(
    page: dict, neighbours: Sequence[dict], thresholds: Witnesses
) -> list[int]:
    """Return the indices of the page's template lines. Pages have a `position`, `path`, `story` and hashed `lines`.

    Neighbours that have the same `story` hash or contain every line of the page are ignored as duplicates.
    """

    def url_distance(other: dict) -> tuple[int, int]:
        return -len(os.path.commonprefix([page["path"], other["path"]])), abs(
            other["position"] - page["position"]
        )

    candidates = [
        other
        for other in neighbours
        if not page["story"] or other["story"] != page["story"]
    ]
    alignments = [
        longest_common_subsequence(page["lines"], other["lines"])
        for other in sorted(candidates, key=url_distance)
    ]
    alignments = [
        alignment for alignment in alignments if len(alignment) < len(page["lines"])
    ]
    if not alignments:
        return []
    match_counts = Counter(line for alignment in alignments for line in alignment)
    min_prose_matches = max(len(alignments), thresholds.for_prose)
    common_lines = set.intersection(*map(set, alignments[: thresholds.nearest]))
    return sorted(
        line
        for line in common_lines
        if not page["is_prose"][line] or match_counts[line] >= min_prose_matches
    )


def longest_common_subsequence(
    first: Sequence[int], second: Sequence[int]
) -> list[int]:
    """Return the positions in `first` of a longest common subsequence, using linear space (Hirschberg, 1975)."""
    common = set(first).intersection(second)
    positions = [position for position, item in enumerate(first) if item in common]
    first, second = [first[position] for position in positions], [
        item for item in second if item in common
    ]
    second_iter = iter(second)
    if all(item in second_iter for item in first):
        return positions
    middle = len(first) // 2
    split = int(
        np.argmax(
            _lcs_lengths(first[:middle], second)
            + _lcs_lengths(first[middle:][::-1], second[::-1])[::-1]
        )
    )
    left_lcs = longest_common_subsequence(first[:middle], second[:split])
    right_lcs = longest_common_subsequence(first[middle:], second[split:])
    return [positions[index] for index in left_lcs] + [
        positions[middle + index] for index in right_lcs
    ]


def _lcs_lengths(first: Sequence[int], second: Sequence[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of `first` and each prefix of `second`."""
    items = np.array(second)
    row = np.zeros(len(second) + 1, np.int32)
    for item in first:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (items == item)))
    return row
