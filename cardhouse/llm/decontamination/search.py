"""Search texts for a block of benchmark items: generate candidates by SimHash, then verify by weighted shingle overlap."""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cardhouse.llm.common.hashing import (
    Words,
    hash_shingles,
    concat_ranges,
    unicode_alphabet,
)
from cardhouse.llm.decontamination.simhash import HammingIndex, WindowFingerprints

WORD_CATEGORIES = "LMN"
WORD_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for leak detection. Case, punctuation and whitespace are ignored.

    A window is a candidate if its fingerprint is within Hamming distance `radius` of an item's. It is a
    leak if it contains at least `min_similarity` of the item's `shingle_words`-word shingles, weighted
    by character count. Item lines with at least `line_words` words are also indexed separately, so that
    a question still matches when its answer or another line has been removed.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    line_words: int = 13

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.line_words and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "a line must hold a shingle of at least one word, and a similarity lie in (0, 1]"
            )


class Leak(NamedTuple):
    item_id: object
    start: int
    end: int
    similarity: float


def window_width(num_words: int) -> int:
    """Round an item's word count down by less than 20% so that many items share a window width."""
    width = 1
    while (next_width := max(width + 1, width * 5 // 4)) <= num_words:
        width = next_width
    return width


class BenchmarkIndex:
    """SimHash index of each item's sliding windows, at that item's window width. Exact copies have distance 0."""

    def __init__(self, items: Iterable[tuple[object, str]], rule: LeakRule):
        self._rule = rule
        passages = list(self._passages(items))
        self._item_ids = [item_id for item_id, _ in passages]
        self._words = _words([passage for _, passage in passages])
        self._weights = []
        starts_by_width = defaultdict(list)
        for start, end in itertools.pairwise(self._words.bounds.tolist()):
            shingles = hash_shingles(self._words.hashes[start:end], rule.shingle_words)
            char_counts = np.convolve(
                self._words.lengths[start:end],
                np.ones(rule.shingle_words, int),
                "valid",
            )
            self._weights.append(dict(zip(shingles.tolist(), char_counts.tolist())))
            width = window_width(end - start)
            starts_by_width[width] += range(start, end - width + 1)
        self._widest = max(starts_by_width, default=1)
        fingerprints = WindowFingerprints(
            self._words.hashes, self._words.lengths, self._widest
        )
        self._indexes = {
            width: (
                starts,
                HammingIndex(fingerprints.of_width(width)[starts], rule.radius),
            )
            for width, starts in starts_by_width.items()
        }

    def leaks(self, texts: Sequence[str]) -> list[list[Leak]]:
        """Return each text's leaks sorted by position.

        Only the most similar match per item is kept, with ties broken by longest span, then earliest position.
        """
        words = _words(texts)
        best_leaks = [{} for _ in texts]
        exact_matches = set()
        for text_idx, start, passage_idx in sorted(
            {*self._candidates(words), *self._short_candidates(words)}
        ):
            if (text_idx, passage_idx) not in exact_matches and (
                leak := self._verify(words, text_idx, start, passage_idx)
            ):
                if leak.similarity == 1:
                    exact_matches.add((text_idx, passage_idx))
                matches = best_leaks[text_idx].get(leak.item_id, leak), leak
                best_leaks[text_idx][leak.item_id] = max(
                    matches, key=lambda m: (m.similarity, m.end - m.start)
                )
        return [
            sorted(leaks_by_item.values(), key=lambda leak: leak.start)
            for leaks_by_item in best_leaks
        ]

    def _passages(
        self, items: Iterable[tuple[object, str]]
    ) -> Iterator[tuple[object, str]]:
        for item_id, text in items:
            lines = text.splitlines()
            total_words, *line_word_counts = np.diff(_words([text, *lines]).bounds)
            if total_words >= self._rule.shingle_words:
                yield item_id, text
            for line, num_words in zip(lines, line_word_counts):
                if self._rule.line_words <= num_words < total_words:
                    yield item_id, line

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield candidate matches as (text index, word offset where the passage would start, passage index)."""
        for batch_start in range(0, len(words.hashes), WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WORD_BATCH_SIZE + self._widest - 1)
            fingerprints = WindowFingerprints(
                words.hashes[batch], words.lengths[batch], self._widest
            )
            for width, (starts, index) in self._indexes.items():
                for query_idx, entry_idx in index.neighbours(
                    fingerprints.of_width(width)[:WORD_BATCH_SIZE]
                ):
                    text_idx = (
                        words.bounds.searchsorted(batch_start + query_idx, "right") - 1
                    )
                    passage_idx = (
                        self._words.bounds.searchsorted(starts[entry_idx], "right") - 1
                    )
                    if batch_start + query_idx + width <= words.bounds[text_idx + 1]:
                        yield text_idx, batch_start + query_idx - starts[
                            entry_idx
                        ] + self._words.bounds[passage_idx], passage_idx

    def _short_candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield candidate matches for texts shorter than a window.

        These may still contain most of a passage, so each is treated as a single window.
        """
        word_counts = np.diff(words.bounds)
        short_indices = np.flatnonzero(
            (self._rule.shingle_words <= word_counts) & (word_counts < self._widest)
        )
        positions = concat_ranges(
            words.bounds[short_indices], word_counts[short_indices]
        )
        fingerprints = WindowFingerprints(
            words.hashes[positions], words.lengths[positions], self._widest
        ).of_parts(word_counts[short_indices])
        for width, (starts, index) in self._indexes.items():
            eligible_indices = np.flatnonzero(word_counts[short_indices] < width)
            for query_idx, entry_idx in index.neighbours(
                fingerprints[eligible_indices]
            ):
                text_idx = short_indices[eligible_indices[query_idx]]
                yield text_idx, words.bounds[text_idx], self._words.bounds.searchsorted(
                    starts[entry_idx], "right"
                ) - 1

    def _verify(
        self, words: Words, text_idx: int, start: int, passage_idx: int
    ) -> Leak | None:
        """Return a leak spanning the first to last matching shingle, or None if similarity is below the threshold."""
        num_words = (
            self._words.bounds[passage_idx + 1] - self._words.bounds[passage_idx]
        )
        weights = self._weights[passage_idx]
        # Pad the window on both sides, since inserted or deleted words shift the alignment.
        padding = num_words // 10 + 1
        low = max(start - padding, words.bounds[text_idx])
        high = min(start + num_words + padding, words.bounds[text_idx + 1])
        window_shingles = hash_shingles(
            words.hashes[low:high], self._rule.shingle_words
        ).tolist()
        similarity = sum(
            weights[shingle] for shingle in weights.keys() & window_shingles
        ) / sum(weights.values())
        if similarity < self._rule.min_similarity:
            return None
        match_positions = [
            position
            for position, shingle in enumerate(window_shingles, low)
            if shingle in weights
        ]
        first_word = match_positions[0]
        last_word = match_positions[-1] + self._rule.shingle_words - 1
        span = (
            np.array(
                [
                    words.starts[first_word],
                    words.starts[last_word] + words.lengths[last_word],
                ]
            )
            - words.offsets[text_idx]
        )
        return Leak(self._item_ids[passage_idx], *span.tolist(), similarity)


def _words(texts: Sequence[str]) -> Words:
    return Words.of(texts, unicode_alphabet(WORD_CATEGORIES))
