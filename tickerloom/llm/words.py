"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import functools
import string
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Lookup table indexed by code point: 0 for a separator, otherwise the case-folded code point + 1.
Alphabet = np.ndarray

_NUM_CODE_POINTS = sys.maxunicode + 1


@functools.cache
def letters() -> Alphabet:
    """Return an alphabet that treats runs of Unicode letters as words and lowercases them."""
    alphabet = np.zeros(_NUM_CODE_POINTS, np.uint32)
    alpha_chars = list(filter(str.isalpha, map(chr, range(_NUM_CODE_POINTS))))
    alphabet[[ord(letter) for letter in alpha_chars]] = [
        ord(letter.lower()[0]) + 1 for letter in alpha_chars
    ]
    return alphabet


@functools.cache
def non_spaces() -> Alphabet:
    """Return an alphabet that splits on ASCII whitespace and lowercases only A-Z."""
    return _build_alphabet_excluding(string.whitespace)


@functools.cache
def alphanumerics() -> Alphabet:
    """Return an alphabet that splits on non-alphanumeric ASCII and lowercases only A-Z."""
    return _build_alphabet_excluding(
        "".join(char for char in map(chr, range(128)) if not char.isalnum())
    )


def _build_alphabet_excluding(separators: str) -> Alphabet:
    alphabet = np.arange(1, _NUM_CODE_POINTS + 1, dtype=np.uint32)
    alphabet[to_code_points(string.ascii_uppercase)] = alphabet[
        to_code_points(string.ascii_lowercase)
    ]
    alphabet[to_code_points(separators)] = 0
    return alphabet


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as flat arrays in word order.

    Attributes:
        hashes: 64-bit hash of each case-folded word.
        starts: Zero-based start position of each word within its text, in code points.
        lengths: Length of each word, in code points.
        chars: Case-folded characters of all words, concatenated.
        offsets: Text boundaries. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    chars: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        return np.split(values, self.offsets[1:-1])

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Return the hash of each word truncated to ``length`` characters."""
        prefix_lengths = np.minimum(self.lengths, length)
        return _hash_char_runs(
            self.chars[concat_ranges(lengths_to_offsets(self.lengths), prefix_lengths)],
            prefix_lengths,
        )

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
        """
        shingle_counts = np.minimum(self.counts, np.maximum(self.counts - width + 1, 1))
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(len(self.hashes) + width * len(shingle_counts), np.uint64)
        padded[concat_ranges(padded_starts, self.counts)] = self.hashes
        num_windows = len(padded) - width + 1
        sums = sum(
            padded[i : i + num_windows] * multiplier
            for i, multiplier in enumerate(_get_hash_multipliers(width))
        )
        shingles = mix64(sums[concat_ranges(padded_starts, shingle_counts)])
        return [
            distinct(text_shingles)
            for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1])
        ]


def split_words(texts: Sequence[str], alphabet: Alphabet) -> Words:
    """Tokenize one or more texts into hashed words."""
    folded = alphabet.take(to_code_points(" ".join(["", *texts, ""])))
    is_word_char = folded != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets = np.searchsorted(starts, text_starts)
    chars = folded[is_word_char]
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(
        _hash_char_runs(chars, lengths), relative_starts, lengths, chars, offsets
    )


def _hash_char_runs(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    terms = _get_hash_multipliers(lengths.max(initial=0)).take(positions)
    terms *= chars
    return mix64(np.add.reduceat(terms, lengths_to_offsets(lengths)))


def _get_hash_multipliers(count: int) -> np.ndarray:
    """Return a pseudorandom odd multiplier per position, to hash a sequence by weighted sum."""
    return mix64(np.arange(count)) | np.uint64(1)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of lengths)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths), lengths
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(
        keys[indices] == query_keys, values[indices], values.dtype.type(default)
    )
