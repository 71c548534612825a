"""Detect toxic passages as the maximal scoring segments of a text's per-word log-odds.

Words that are significantly more common in toxic texts are scored by their log-odds, smoothed with
a Dirichlet prior. All other words share one slightly negative score, so a passage ends where toxic
words become sparse. Long clean texts can reach high segment scores by chance, so scores are
calibrated with a Gumbel (extreme-value) distribution fitted on held-out folds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.calibration import GumbelDistribution, fit_gumbel_distribution
from tickerloom.llm.samples import sample_labelled_texts
from tickerloom.llm.segments import Segment, maximal_segments
from tickerloom.llm.words import Words, letters, lookup_sorted, mix64, split_words
from tickerloom.llm.workers import map_texts, stream_texts
from tickerloom.scratch import materialize

# Each word's prefix is also counted as a stem, so that the model generalizes to inflected forms.
STEM_LENGTH = 5
# Minimum effect size: even a significant token must be this many times likelier in toxic text.
MIN_ODDS = 6.0

_NUM_FOLDS = 5
_MIN_PENALTY = 0.01
_MAX_PENALTY = 0.5
_DEDUP_SHINGLE_SIZE = 5

_RESULT_SCHEMA = (
    "score double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, score: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of toxic words and stems, their log-odds, and a default for all other words."""

    tokens: np.ndarray
    log_odds: np.ndarray
    other: float

    def segments(
        self, words: Words, token_hashes: list[np.ndarray]
    ) -> list[list[Segment]]:
        """Return each text's maximal scoring segments. A word takes its highest token score."""
        scores = [
            lookup_sorted(self.tokens, self.log_odds, hashes, self.other)
            for hashes in token_hashes
        ]
        return list(map(maximal_segments, words.by_text(np.max(scores, axis=0))))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the Gumbel distribution that calibrates its segment scores to probabilities."""

    lexicon: Lexicon
    law: GumbelDistribution

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct with the text's overall ``score``, from 0 to 1, and toxic ``passages``.

        A passage is included if it scores at least 0.5 on its own. It spans ``[start, end)`` in
        zero-based code point offsets. Texts that are null, empty or free of toxic words score 0
        and have no passages. Rows are scored independently of each other.
        """
        return map_texts(text, self._assess, _RESULT_SCHEMA)

    def _assess(self, texts: list[str]) -> list[tuple]:
        words = split_words(texts, letters())
        return list(
            map(
                self._verdict,
                self.lexicon.segments(words, _hash_words_and_stems(words)),
                words.by_text(words.starts),
                words.by_text(words.starts + words.lengths),
            )
        )

    def _verdict(
        self, segments: list[Segment], starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        if not segments:
            return 0.0, []
        log_odds = [
            _combine_segment_scores(segments, len(starts)),
            *(segment.score for segment in segments),
        ]
        text_score, *passage_scores = self.law.probability(
            np.array(log_odds), len(starts)
        ).tolist()
        return text_score, [
            (starts[segment.start], ends[segment.end - 1], segment.score, passage_score)
            for segment, passage_score in zip(segments, passage_scores)
            if passage_score >= 0.5
        ]


def _hash_words_and_stems(words: Words) -> list[np.ndarray]:
    return [words.hashes, mix64(words.prefix_hashes(STEM_LENGTH))]


def _combine_segment_scores(segments: list[Segment], n_words: int) -> float:
    """Return the top score plus each other score's excess over the chance level, log(n_words)."""
    top_score, *other_scores = sorted(
        (segment.score for segment in segments), reverse=True
    ) or [0.0]
    return top_score + sum(
        max(score - math.log(n_words), 0.0) for score in other_scores
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_tokens: int = 200_000,
    prior_strength: float = 2.0,
) -> ToxicityModel:
    """Train on the ``text`` of documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    Duplicate rows, duplicate texts and most near duplicates are counted once, and each word is
    counted once per text. Other labels and columns are ignored. If either class has no examples,
    no text is classified as toxic.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled uniformly.
        max_tokens: Maximum number of candidate words and stems for the lexicon.
        prior_strength: Pseudocount of the prior that a token is neutral.
    """
    examples = materialize(
        _drop_near_duplicates(
            sample_labelled_texts(documents, labels, label, max_examples)
        )
    )
    tokens, counts, totals = _count_tokens(examples, max_tokens)

    def fit_lexicon(train_folds: np.ndarray) -> Lexicon:
        return _build_lexicon(
            tokens,
            counts[:, train_folds].sum(1),
            totals[train_folds].sum(0),
            prior_strength,
        )

    folds = np.arange(_NUM_FOLDS)
    fold_lexicons = [fit_lexicon(folds != fold) for fold in folds]
    return ToxicityModel(fit_lexicon(folds), _calibrate(examples, fold_lexicons))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash, which near duplicates usually share, and assign folds."""

    def compute_min_hashes(texts: list[str]) -> np.ndarray:
        shingle_sets = split_words(texts, letters()).shingle_sets(_DEDUP_SHINGLE_SIZE)
        return np.array([shingles[:1].sum() for shingles in shingle_sets]).view(
            np.int64
        )

    dedup_window = Window.partitionBy("family", "label").orderBy(F.xxhash64("text"))
    return (
        examples.withColumn("family", map_texts("text", compute_min_hashes, "bigint"))
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select(
            "text",
            "label",
            F.pmod("family", F.lit(_NUM_FOLDS)).cast("int").alias("fold"),
        )
    )


def _count_tokens(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate toxic tokens, their counts by fold and label, and totals over all tokens."""

    def hash_distinct_words(texts: list[str]) -> list[np.ndarray]:
        words = split_words(texts, letters())
        tokens = np.stack(_hash_words_and_stems(words), axis=1)
        return [
            text_tokens[np.unique(text_tokens[:, 0], return_index=True)[1]]
            .ravel()
            .view(np.int64)
            for text_tokens in words.by_text(tokens)
        ]

    fold_label_key = F.col("fold") * 2 + F.col("label")
    all_keys = range(2 * _NUM_FOLDS)
    tokens_col = stream_texts("text", hash_distinct_words, "array<bigint>")
    tokenized = examples.withColumn("tokens", tokens_col)
    totals_by_key = dict(
        tokenized.groupBy(fold_label_key).agg(F.sum(F.size("tokens"))).collect()
    )
    totals = np.array([totals_by_key.get(key, 0) for key in all_keys]).reshape(
        _NUM_FOLDS, 2
    )

    clean_total, toxic_total = totals.sum(axis=0).tolist()
    toxic_count = F.col("toxic")
    clean_count = F.col("uses") - F.col("toxic")
    candidates = (
        tokenized.select("fold", "label", F.explode_outer("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.count("token").alias("uses"),
            F.sum("label").alias("toxic"),
            F.array(*(F.count_if(fold_label_key == key) for key in all_keys)).alias(
                "counts"
            ),
        )
        .filter(
            (F.least(toxic_count, "uses") > 1)
            & (toxic_count * clean_total > 2 * clean_count * toxic_total)
        )
        .orderBy((toxic_count / (clean_count + 1)).desc(), "token")
        .limit(limit)
        .toArrow()
    )
    tokens = candidates["token"].to_numpy().view(np.uint64)
    counts = (
        candidates["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS, 2)
    )
    order = np.argsort(tokens)
    return tokens[order], counts[order], totals


def _build_lexicon(
    tokens: np.ndarray, counts: np.ndarray, totals: np.ndarray, prior: float
) -> Lexicon:
    """Build a lexicon of significant tokens from per-token and total clean and toxic counts."""
    if not totals.all():
        return Lexicon(tokens[:0], np.zeros(0), -_MIN_PENALTY)
    class_fractions = totals / totals.sum()
    # The two Dirichlet priors have the same mean, with weights proportional to the class sizes.
    smoothed_rates = (counts + prior * class_fractions) / class_fractions
    log_odds = np.log(smoothed_rates[:, 1] / smoothed_rates[:, 0])

    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_fractions
    likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    # Correct for multiple testing: the threshold grows with the number of candidate tokens.
    significant = (likelihood_ratio > math.log(len(tokens) + 1)) & (
        log_odds > math.log(MIN_ODDS)
    )

    clean_other_rate, toxic_other_rate = (
        totals - counts[significant].sum(axis=0) + prior * class_fractions
    ) / totals
    penalty = np.clip(
        math.log(clean_other_rate / toxic_other_rate), _MIN_PENALTY, _MAX_PENALTY
    )
    return Lexicon(tokens[significant], log_odds[significant], -float(penalty))


def _calibrate(examples: DataFrame, fold_lexicons: list[Lexicon]) -> GumbelDistribution:
    """Fit the Gumbel distribution to the examples' out-of-fold scores."""

    def score_texts(texts: list[str]) -> pa.StructArray:
        words = split_words(texts, letters())
        tokens = _hash_words_and_stems(words)
        word_counts = words.counts.tolist()
        fold_scores = [
            map(_combine_segment_scores, lexicon.segments(words, tokens), word_counts)
            for lexicon in fold_lexicons
        ]
        return pa.StructArray.from_arrays(
            [list(zip(*fold_scores)), word_counts], ["evidence", "n_words"]
        )

    scores = map_texts("text", score_texts, "evidence array<double>, n_words bigint")
    out_of_fold_scores = examples.select(
        scores["evidence"][F.col("fold")], scores["n_words"], "label"
    )
    return fit_gumbel_distribution(
        *np.array(sorted(out_of_fold_scores.collect())).reshape(-1, 3).T
    )
