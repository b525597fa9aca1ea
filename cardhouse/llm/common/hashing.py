"""Vectorized 64-bit hashing of words and shingles over batches of texts."""

import string
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from cardhouse.llm.common.documents import WHITESPACE_CHARS

# Odd multipliers with well-mixed bits: the two SplitMix64 finalizer constants and the golden ratio.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
CODE_BITS = 21
SPAN_BATCH_SIZE = 1 << 13


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def hash_spans(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span of `codes`. Spans must be non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SPAN_BATCH_SIZE)
        sizes = lengths[batch]
        positions = concat_ranges(starts[batch], sizes)
        packed_codes = (
            (positions - np.repeat(starts[batch], sizes)) << CODE_BITS
        ) | codes[positions]
        hashes[batch] = np.add.reduceat(
            mix(packed_codes.view(np.uint64)), np.cumsum(sizes) - sizes
        )
    return hashes


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words. Shorter input yields one shingle; empty input yields none."""
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_shingles]
    return mix(hashes)


@cache
def non_blank_alphabet() -> np.ndarray:
    """Build an alphabet that splits words on ASCII whitespace and lowercases only A-Z.

    An alphabet is a lookup table mapping each code point to its case-folded value plus one, or to zero for delimiters.
    """
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[list(string.ascii_uppercase.encode())] = alphabet[
        list(string.ascii_lowercase.encode())
    ]
    alphabet[list(WHITESPACE_CHARS.encode())] = 0
    return alphabet


@cache
def unicode_alphabet(categories: str) -> np.ndarray:
    """Build a lowercasing alphabet from the given major Unicode categories, such as "LM" for letters and marks."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercase_codes = (
        ord(c.lower()[0]) + 1 if unicodedata.category(c)[0] in categories else 0
        for c in characters
    )
    return np.fromiter(lowercase_codes, np.uint32)


def encode(texts: Sequence[str], alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into one array with a delimiter around each.

    Return the codes and an array of each text's start offset, followed by the end offset.
    """
    joined = "\n".join(["", *texts, ""])
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return alphabet.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32)), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as spans of `codes`. Text `i` has words `bounds[i]:bounds[i + 1]`."""

    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> "Words":
        codes, offsets = encode(texts, alphabet)
        boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(
            codes,
            offsets,
            starts,
            lengths,
            hash_spans(codes, starts, lengths),
            starts.searchsorted(offsets),
        )

    def by_text(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]
