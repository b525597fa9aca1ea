"""SimHash fingerprints of sliding windows (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCKS, BLOCK_VALUES = 4, 1 << 16
SHORT_WORD_LENGTH = 3
# Each word contributes 0 or 3 votes per bit. Short words are common in any text, so they are down-weighted to 1 or 2.
MAX_VOTES = 3
WINDOW_BATCH_SIZE = 1 << 11


class WindowFingerprints:
    """Computes the SimHash of any window in a word sequence from prefix sums of per-bit votes."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(MAX_VOTES * max_width)
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._counter, copy=False)
        )
        is_short = (lengths <= SHORT_WORD_LENGTH).astype(self._counter)[:, None]
        votes *= MAX_VOTES - 2 * is_short
        votes += is_short
        # Each 64-bit lane packs several counters. Overflow cancels out when two prefix sums are subtracted.
        lanes = votes.view(np.uint64)
        self._running = np.zeros((len(lanes) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=self._running[1:])

    def of_width(self, width: int) -> np.ndarray:
        end_sums = self._running[width:]
        start_sums = self._running[:-width]
        fingerprints = np.empty(len(end_sums), np.uint64)
        for batch in (
            slice(start, start + WINDOW_BATCH_SIZE)
            for start in range(0, len(end_sums), WINDOW_BATCH_SIZE)
        ):
            votes = (end_sums[batch] - start_sums[batch]).view(self._counter)
            fingerprints[batch] = np.packbits(votes > MAX_VOTES * width // 2).view(
                np.uint64
            )
        return fingerprints

    def of_parts(self, sizes: np.ndarray) -> np.ndarray:
        """Return the fingerprints of consecutive, non-overlapping windows of the given sizes."""
        ends = np.cumsum(sizes)
        votes = (self._running[ends] - self._running[ends - sizes]).view(self._counter)
        return np.packbits(votes > MAX_VOTES * sizes[:, None] // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within a given Hamming distance.

    Two fingerprints within `radius` differ by at most `radius // 4` bits in at least one of their four 16-bit
    blocks, so each block is indexed under every value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        self._tables = [
            _BlockTable.of(values, flip_masks)
            for values in _split_into_blocks(fingerprints)
        ]

    def neighbours(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the Hamming radius."""
        matches = set()
        for table, values in zip(self._tables, _split_into_blocks(queries)):
            for query_indices, entry_indices in table.listed_under(values):
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_indices)
                        ^ self._fingerprints.take(entry_indices)
                    )
                    <= self._radius
                )
                if in_radius.any():
                    matches.update(
                        zip(
                            query_indices[in_radius].tolist(),
                            entry_indices[in_radius].tolist(),
                        )
                    )
        return matches


class _BlockTable(NamedTuple):
    """Inverted index from block values to fingerprint indices, with posting lists concatenated in `entries`.

    `starts` holds each list's offset (0 if empty), and `goes_on` flags entries that are not the last in their list.
    """

    starts: np.ndarray
    entries: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, flip_masks: np.ndarray) -> "_BlockTable":
        keys = (values[:, None] ^ flip_masks).ravel()
        order = np.argsort(keys)
        sizes = np.bincount(keys, minlength=BLOCK_VALUES)
        starts = np.where(sizes, np.cumsum(sizes) - sizes + 1, 0).astype(
            np.min_scalar_type(len(keys))
        )
        entries = np.append(0, order // len(flip_masks)).astype(
            np.min_scalar_type(len(values))
        )
        return cls(starts, entries, np.pad(np.diff(keys[order]) == 0, 1))

    def listed_under(
        self, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan the values' posting lists in lockstep, yielding (query indices, entries) for lists not yet exhausted."""
        positions = self.starts.take(values)
        query_indices = np.flatnonzero(positions > 0)
        positions = positions.take(query_indices).astype(np.intp)
        while len(query_indices):
            yield query_indices, self.entries.take(positions)
            active_indices = np.flatnonzero(self.goes_on.take(positions))
            query_indices = query_indices.take(active_indices)
            positions = positions.take(active_indices) + 1


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
