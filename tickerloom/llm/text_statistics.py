"""Features that distinguish prose from lists, spam and noise in any space-delimited script."""

from __future__ import annotations

import numpy as np

from tickerloom.llm.words import (
    to_code_points,
    letters,
    mix64,
    non_spaces,
    lengths_to_offsets,
    split_words,
)

NAMES = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "log_line_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

_MAX_SHORT_WORD_LENGTH = 3
_PUNCTUATION = to_code_points(".,;:?'\"()-")


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Return one row per text and one column per entry in ``NAMES``. Texts with no words get zeros."""
    words = split_words(texts, non_spaces())
    word_stats = map(
        _compute_word_statistics,
        words.by_text(words.hashes),
        words.by_text(words.lengths),
    )
    return np.hstack(
        [
            list(word_stats),
            list(map(_compute_line_statistics, texts)),
            _compute_char_ratios(texts),
        ]
    )


def _compute_word_statistics(hashes: np.ndarray, lengths: np.ndarray) -> list[float]:
    if not (n_words := len(hashes)):
        return [0.0] * 7
    sorted_hashes = np.sort(hashes)
    sorted_bigrams = np.sort(mix64(hashes[:-1]) + hashes[1:])
    run_boundaries = np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1])
    return [
        np.log1p(n_words),
        np.log(lengths.sum() / n_words),
        np.count_nonzero(lengths <= _MAX_SHORT_WORD_LENGTH) / n_words,
        (n_words - 1 - len(run_boundaries)) / n_words,
        np.count_nonzero(sorted_bigrams[1:] == sorted_bigrams[:-1]) / n_words,
        (np.diff(run_boundaries, prepend=-1, append=n_words - 1).max() - 1) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
    ]


def _compute_line_statistics(text: str) -> list[float]:
    if not (lines := [line for line in map(str.strip, text.splitlines()) if line]):
        return [0.0] * 2
    total_chars = sum(map(len, lines))
    return [
        1 - sum(map(len, set(lines))) / total_chars,
        np.log(total_chars / len(lines)),
    ]


def _compute_char_ratios(texts: list[str]) -> np.ndarray:
    """Return the fraction of each text's non-whitespace characters in each character class."""
    code_points = to_code_points(" ".join([*texts, ""]))
    case_folded = letters().take(code_points)
    class_masks = (
        non_spaces().take(code_points) != 0,
        case_folded != 0,
        (case_folded != 0) & (case_folded != code_points + 1),
        (code_points >= ord("0")) & (code_points <= ord("9")),
        np.isin(code_points, _PUNCTUATION, kind="sort"),
    )
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    n_non_space, n_letters, n_upper, n_digits, n_punctuation = (
        np.add.reduceat(mask, offsets, dtype=np.int32) for mask in class_masks
    )
    n_symbols = n_non_space - n_letters - n_digits - n_punctuation
    return (
        np.array([n_letters, n_upper, n_digits, n_punctuation, n_symbols])
        / np.maximum(n_non_space, 1)
    ).T
