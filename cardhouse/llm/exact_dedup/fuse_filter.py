"""A vectorised implementation of the 3-wise binary fuse filter (Graf and Lemire, 2022)."""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from cardhouse.llm.common.hashing import mix

ARITY = 3
MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """A static approximate membership filter for 64-bit keys.

    Uses about 18 bits per key, with no false negatives and a false positive rate of 1 in 65,536.
    """

    seed: int
    segment_bits: int
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Use the sizing from the paper, so that peeling almost always succeeds with the first seed.
        segment_bits = min(int(math.log(size, 3.33) + 2.25), MAX_SEGMENT_BITS)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(ARITY, math.ceil(size * size_factor / (1 << segment_bits)))
        for seed in itertools.count():
            fuse_filter = cls(
                seed, segment_bits, np.zeros(num_segments << segment_bits, np.uint16)
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, key_fingerprints = self._place(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots]) == key_fingerprints

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slots (one in each of three consecutive segments) and its fingerprint."""
        hashes = mix(keys.view(np.uint64) + np.uint64(self.seed))
        num_start_segments = (len(self.fingerprints) >> self.segment_bits) - ARITY + 1
        hash_indices = np.arange(ARITY, dtype=np.uint64)[:, None]
        segments = (((hashes >> 32) * num_start_segments) >> 32) + hash_indices
        offsets = (mix(hashes) >> (hash_indices * MAX_SEGMENT_BITS)) & (
            (1 << self.segment_bits) - 1
        )
        return ((segments << self.segment_bits) | offsets).view(
            np.int64
        ), hashes.astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign fingerprints in reverse order. Return False if peeling fails."""
        slots, key_fingerprints = self._place(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        key_index_sums = np.zeros_like(slot_counts)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), ARITY))
        peel_rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, ARITY))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        for peeled, target_slots in reversed(peel_rounds):
            self.fingerprints[target_slots] = key_fingerprints[
                peeled
            ] ^ np.bitwise_xor.reduce(self.fingerprints[slots[:, peeled]])
        return not slot_counts.any()
