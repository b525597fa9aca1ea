"""A run-length encoded Burrows-Wheeler transform (BWT) index for computing matching statistics of passages.

Based on the r-index of Gagie, Navarro and Prezza (2020) and the streamed matching statistics of Boucher
et al. (2021). The final index size is proportional to the number of runs, which barely grows with duplicate text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

POSITION_BITS = 21
MAX_SYMBOLS = (1 << POSITION_BITS) - 1
MAX_STRIDE = 64


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive symbols by prefix doubling, packing two ranks and a position per int64."""
    size = len(symbols)
    symbol_bits = int(symbols.max()).bit_length()
    if size > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
    prefix_length = 2 * POSITION_BITS // symbol_bits
    positions = np.arange(size)
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, prefix_length))
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    while True:
        keys <<= POSITION_BITS
        keys |= positions
        keys.sort()
        order = keys & MAX_SYMBOLS
        keys >>= POSITION_BITS
        is_new_rank = np.append(True, keys[1:] != keys[:-1])
        if is_new_rank.all():
            return order
        ranks = np.zeros(size + prefix_length, np.int32)
        ranks[order] = np.cumsum(is_new_rank, dtype=np.int32)
        keys = ranks[:size].astype(np.int64) << POSITION_BITS | ranks[prefix_length:]
        prefix_length *= 2


def longest_common_extensions(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each pair of distinct suffixes. The last symbol must be unique."""
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    stride = 8
    padded = np.pad(symbols, (0, MAX_STRIDE))
    while len(pending):
        windows = np.lib.stride_tricks.sliding_window_view(padded, stride)
        offsets = lengths[pending]
        mismatches = (
            windows[left[pending] + offsets] != windows[right[pending] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[pending] += np.where(all_match, stride, first_mismatch)
        pending = pending[all_match]
        stride = min(2 * stride, MAX_STRIDE)
    return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """Stores each BWT run's first row, the LF-mapping target of that row, and two match lengths.

    LF-mapping (a backward step) keeps the rows of a run contiguous. Only the first and last rows get a
    new neighbour, from the nearest run of the same symbol. `above` and `below` are the longest common
    prefix (LCP) lengths with those neighbours, computed from the suffixes sampled at run boundaries.
    """

    passage_lengths: np.ndarray
    run_starts: np.ndarray
    targets: np.ndarray
    above: np.ndarray
    below: np.ndarray

    @classmethod
    def build(cls, passages: Sequence[bytes]) -> "RunLengthIndex":
        """Build the index. Unique separators, which sort before all bytes, keep matches from crossing passages."""
        lengths = np.array([len(passage) for passage in passages])
        symbols = (
            np.frombuffer(b"\0".join([*passages, b""]), np.uint8).astype(np.int32)
            + len(passages)
            + 1
        )
        symbols[np.cumsum(lengths + 1) - 1] = np.arange(1, len(passages) + 1)
        symbols = symbols.astype(np.min_scalar_type(symbols.max()))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_starts = np.flatnonzero(
            np.concatenate([[True], bwt[1:] != bwt[:-1], [True]])
        )
        runs_by_symbol = np.argsort(bwt[run_starts[:-1]], kind="stable")
        first_rows = run_starts[runs_by_symbol]
        last_rows = run_starts[runs_by_symbol + 1] - 1
        boundary_lcps = 1 + longest_common_extensions(
            symbols, suffixes[last_rows[:-1]], suffixes[first_rows[1:]]
        )
        boundary_lcps[bwt[last_rows[:-1]] != bwt[first_rows[1:]]] = 0
        lf_targets, lcp_above, lcp_below = np.zeros((3, len(runs_by_symbol)), np.int32)
        lf_targets[runs_by_symbol[1:]] = np.cumsum(last_rows - first_rows + 1)[:-1]
        lcp_above[runs_by_symbol[1:]] = lcp_below[runs_by_symbol[:-1]] = boundary_lcps
        return cls(
            lengths, run_starts.astype(np.int32), lf_targets, lcp_above, lcp_below
        )

    def matching_statistics(self) -> list[np.ndarray]:
        """For each passage offset, return the length of the longest substring starting there that occurs elsewhere.

        All passages are traversed backwards through the index in lockstep, starting from their separator rows.
        """
        longest_first = np.argsort(-self.passage_lengths, kind="stable")
        ends = np.cumsum(self.passage_lengths)
        match_lengths = np.empty(ends[-1], np.int32)
        rows = longest_first.astype(np.int32)
        positions = ends[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(self.passage_lengths))[:-1]
        for count in active_counts:
            rows = rows[:count]
            positions = positions[:count] - 1
            next_runs = self.run_starts.searchsorted(rows, "right")
            runs = next_runs - 1
            run_offsets = rows - self.run_starts[runs]
            lcp_above = np.where(
                run_offsets == 0, self.above[runs], lcp_above[:count] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.run_starts[next_runs],
                self.below[runs],
                lcp_below[:count] + 1,
            )
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = self.targets[runs] + run_offsets
        return np.split(match_lengths, ends[:-1])
