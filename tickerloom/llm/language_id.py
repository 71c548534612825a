"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character n-grams and lexicon membership. Training needs
only document-level labels: runs of words are spliced into synthetic code-switched sequences,
which are used to learn both the feature weights and the language transition scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.crf import forward_backward
from tickerloom.llm.samples import hash_uniform
from tickerloom.llm.words import (
    Words,
    letters,
    lookup_sorted,
    mix64,
    concat_ranges,
    lengths_to_offsets,
    split_words,
)
from tickerloom.llm.workers import map_texts

UNDETERMINED_LANGUAGE = "und"

# Longer texts are split into multiple chains so that inference can be vectorized across a batch.
CHAIN_WORDS = 256
PASSAGE_CHARS = 1000
LEXICON_WORDS = 500

# Features are computed once per distinct word in a chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 512 * 1024
_FEATURE_BITS = 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)

_MEAN_RUN_WORDS = 16
_STEPS_PER_LANGUAGE = 50
_STEP_CHAINS, _STEP_CHAIN_WORDS = 64, 48
_LEARNING_RATE = 0.15

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class _FeatureIndices:
    """Row indices into the weight matrix for word-level and character-level features."""

    of_words: list[np.ndarray]
    of_chars: list[np.ndarray]
    lengths: np.ndarray

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        char_scores = sum(weights.take(rows, axis=0) for rows in self.of_chars)
        word_scores = sum(weights.take(rows, axis=0) for rows in self.of_words)
        return word_scores + np.add.reduceat(
            char_scores, lengths_to_offsets(self.lengths)
        )

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active weight rows and, for each, ``errors`` summed over its occurrences."""
        word_indices = np.arange(len(self.lengths))
        feature_to_word = np.concatenate(
            [word_indices] * len(self.of_words)
            + [np.repeat(word_indices, self.lengths)] * len(self.of_chars)
        )
        rows, inverse = np.unique(
            np.concatenate(self.of_words + self.of_chars), return_inverse=True
        )
        return rows, np.stack(
            [np.bincount(inverse, column[feature_to_word]) for column in errors.T],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification.

    Attributes:
        languages: Sorted language labels.
        lexicon: Sorted hashes of the most frequent words in each language.
        listings: For each lexicon entry, a hash of the set of languages in which it is frequent.
        weights: Weight matrix with one row per hashed feature and one column per language.
        transitions: Transition scores from the row's language to the column's language.
    """

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's dominant ``lang``, its ``score`` and language ``spans``.

        ``lang`` is the language with the highest expected fraction of words, with ties broken by
        name, and ``score`` is that fraction. Spans are zero-based ``[start, end)`` code point
        ranges. Null texts and texts without letters return ``und`` with score 0 and no spans, as
        do all texts if the model has no languages. Rows are processed independently.
        """
        return map_texts(text, self._identify, _RESULT_SCHEMA, _CHUNK_BYTES)

    def _identify(self, texts: list[str]) -> pa.StructArray | list[tuple]:
        words = split_words(texts, letters())
        if not self.languages or not len(words.hashes):
            return [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts)
        _, unique_indices, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        features = self.features(
            words, lengths_to_offsets(words.lengths), unique_indices
        )
        emissions = features.emissions(self.weights)[inverse]
        marginals, _ = forward_backward(
            emissions, self.transitions, _compute_chain_lengths(words.counts)
        )

        text_indices = words.owners
        expected_counts = np.stack(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        )
        best_labels = np.where(
            words.counts > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        label_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        scores = np.minimum(
            expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1.0
        )
        return pa.StructArray.from_arrays(
            [
                label_names.take(best_labels),
                scores,
                _build_language_spans(words, marginals.argmax(axis=1), label_names),
            ],
            ["lang", "score", "spans"],
        )

    def features(
        self, words: Words, char_offsets: np.ndarray, word_indices: np.ndarray
    ) -> _FeatureIndices:
        """Extract features for the selected words, given each word's offset in ``words.chars``."""
        lengths = words.lengths[word_indices]
        chars = words.chars[concat_ranges(char_offsets[word_indices], lengths)]
        starts = lengths_to_offsets(lengths)
        positions = np.arange(len(chars))
        remaining = np.repeat(starts + lengths, lengths) - positions

        prefix = np.uint64(1 << 32)
        suffix = np.uint64(2 << 32)
        ngram = np.uint64(3 << 32)
        word_features = [
            mix64(
                lookup_sorted(
                    self.lexicon, self.listings, words.hashes[word_indices], 0
                )
            )
        ]
        for size in _AFFIX_LENGTHS:
            has_affix = lengths >= size
            prefix = mix64(
                prefix + chars.take(starts + size - 1, mode="clip") * has_affix
            )
            suffix = mix64(
                suffix + chars.take(starts + lengths - size, mode="clip") * has_affix
            )
            word_features += [prefix, suffix]
        char_features = []
        for size in _NGRAM_LENGTHS:
            ngram = mix64(
                ngram
                + chars.take(positions + size - 1, mode="clip") * (remaining >= size)
            )
            char_features.append(ngram)
        return _FeatureIndices(
            list(map(_hash_to_feature_index, word_features)),
            list(map(_hash_to_feature_index, char_features)),
            lengths,
        )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _compute_chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    """Return the chain lengths after splitting texts into chains of up to ``CHAIN_WORDS`` words."""
    chain_counts = -(-word_counts // CHAIN_WORDS)
    chain_offsets = (
        concat_ranges(np.zeros_like(chain_counts), chain_counts) * CHAIN_WORDS
    )
    return np.minimum(np.repeat(word_counts, chain_counts) - chain_offsets, CHAIN_WORDS)


def _build_language_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    first_indices = np.flatnonzero(
        np.diff(words.owners * len(label_names) + labels, prepend=-1)
    )
    last_indices = np.append(first_indices[1:], len(labels)) - 1
    ends = words.starts[last_indices] + words.lengths[last_indices]
    spans = pa.StructArray.from_arrays(
        [words.starts[first_indices], ends, label_names.take(labels[first_indices])],
        ["start", "end", "lang"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, words.offsets).astype(np.int32), spans
    )


def fit_language_model(
    examples_df: DataFrame, max_passages: int = 3200
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    The CRF is trained on a sample of at most ``max_passages`` distinct passages, with an equal
    quota per language. Each passage has up to ``PASSAGE_CHARS`` characters and can come from
    anywhere in a text. Rows with a null language or no letters are skipped, and other columns are
    ignored. The model is independent of row order and has no languages if no rows are usable.
    """
    passages = sorted(_sample_passages(examples_df, max_passages).collect())
    languages = tuple(sorted({row.lang for row in passages}))
    words = split_words([row.passage for row in passages], letters())
    labels = np.repeat([languages.index(row.lang) for row in passages], words.counts)
    model = LanguageModel(
        languages,
        *_build_lexicon(words.hashes, labels, len(languages)),
        weights=np.zeros((2**_FEATURE_BITS, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages))),
    )
    if len(labels):
        _train_crf(model, words, labels)
    return model


def _sample_passages(examples_df: DataFrame, max_passages: int) -> DataFrame:
    labelled_df = examples_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts_df.orderBy("lang").limit(max_passages + 1).collect())
    if not (quota := max_passages // max(len(text_counts), 1)):
        raise ValueError(
            f"there are more languages than the {max_passages} passages to learn them from"
        )
    text_count_map = F.map_from_arrays(
        F.lit(list(text_counts)).cast("array<string>"),
        F.lit(list(text_counts.values())).cast("array<bigint>"),
    )
    passage_pattern = rf"(?s).{{1,{PASSAGE_CHARS}}}(?=\s|\z)|.{{1,{PASSAGE_CHARS}}}"
    sample_window = Window.partitionBy("lang").orderBy(
        hash_uniform("lang", "passage"), "passage"
    )
    return (
        labelled_df.filter(hash_uniform("text") * text_count_map[F.col("lang")] < quota)
        .select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(passage_pattern), 0)).alias(
                "passage"
            ),
        )
        .filter(F.col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= quota)
    )


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    membership: dict[int, int] = {}
    for language, language_hash in enumerate(mix64(np.arange(n_languages)).tolist()):
        unique_hashes, counts = np.unique(
            hashes[labels == language], return_counts=True
        )
        top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        for word in unique_hashes[top_indices][counts[top_indices] > 1].tolist():
            membership[word] = membership.get(word, 0) ^ language_hash
    lexicon = sorted(membership)
    return np.array(lexicon, np.uint64), np.array(
        [membership[word] for word in lexicon], np.uint64
    )


def _train_crf(model: LanguageModel, words: Words, labels: np.ndarray) -> None:
    """Train the model's weights and transitions in place with AdaGrad."""
    rng = np.random.default_rng(0)
    char_offsets = lengths_to_offsets(words.lengths)
    chain_lengths = np.full(_STEP_CHAINS, _STEP_CHAIN_WORDS)
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(_STEPS_PER_LANGUAGE * len(model.languages)):
        batch_indices = _sample_mixed_language_indices(labels, chain_lengths.sum(), rng)
        targets = np.eye(len(model.languages))[labels[batch_indices]]
        features = model.features(words, char_offsets, batch_indices)
        marginals, expected_transitions = forward_backward(
            features.emissions(model.weights), model.transitions, chain_lengths
        )

        rows, grad = features.gradient(targets - marginals)
        weight_accumulator[rows] += grad**2
        model.weights[rows] += _LEARNING_RATE * grad / np.sqrt(weight_accumulator[rows])

        chains = targets.reshape(_STEP_CHAINS, _STEP_CHAIN_WORDS, -1)
        grad = (
            np.tensordot(chains[:, :-1], chains[:, 1:], ([0, 1], [0, 1]))
            - expected_transitions
        )
        transition_accumulator += grad**2
        model.transitions[:] += _LEARNING_RATE * grad / np.sqrt(transition_accumulator)


def _sample_mixed_language_indices(
    labels: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` word indices in random-length runs, each from a uniformly drawn language.

    ``labels`` must be sorted so that each language's words are contiguous.
    """
    language_offsets = np.flatnonzero(np.diff(labels, prepend=-1))
    counts = np.diff(language_offsets, append=len(labels))
    run_ids = np.cumsum(rng.random(size) < 1 / _MEAN_RUN_WORDS)
    language = rng.integers(len(language_offsets), size=run_ids[-1] + 1)[run_ids]
    start = rng.integers(len(labels), size=run_ids[-1] + 1)[run_ids]
    return language_offsets[language] + (start + np.arange(size)) % counts[language]
