"""Test quality classifier components against direct computation, and accuracy on synthetic text."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    evaluate_on_texts,
    with_conflicting_columns,
    words,
)
from tickerloom.llm.calibration import fit_isotonic_regression
from tickerloom.llm.quality import FourierFeatures, fit_quality_model
from tickerloom.llm.text_statistics import NAMES, compute_text_statistics


def generate_labelled_texts(rng, count):
    def generate_junk(size):
        tokens = words(rng, size)
        return rng.choice(
            [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * size]
        )

    sizes = (rng.randint(20, 600) for _ in range(count))
    return [
        (
            (generate_prose(rng, size), 1)
            if rng.random() < 0.7
            else (generate_junk(size), 0)
        )
        for size in sizes
    ]


def fit(spark, labelled, **options):
    labels_df = create_df(
        spark, "doc_id bigint, quality int", enumerate(label for _, label in labelled)
    )
    docs_df = documents(spark, (text for text, _ in labelled))
    return fit_quality_model(docs_df, with_conflicting_columns(labels_df), **options)


@pytest.fixture(scope="module")
def training():
    labelled = generate_labelled_texts(random.Random(0), 300)
    return [
        *labelled,
        *labelled[:9],
        *((edge_case, 0) for edge_case in EDGE_CASE_TEXTS),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit(spark, [*training, ("unlabelled", None)], ridge=0.05)


def test_text_statistics_match_hand_computed_values():
    (stats,) = compute_text_statistics(["Ab ab\nAb ab\n1234, $"])
    assert dict(zip(NAMES, stats)) == pytest.approx(
        {
            "log_words": math.log(7),
            "log_word_length": math.log(14 / 6),
            "short_word_share": 5 / 6,
            "repeated_word_share": 3 / 6,
            "repeated_pair_share": 2 / 6,
            "top_word_share": 3 / 6,
            "stutter_share": 3 / 6,
            "repeated_line_share": 5 / 17,
            "log_line_length": math.log(17 / 3),
            "letter_share": 8 / 14,
            "capital_share": 2 / 14,
            "digit_share": 4 / 14,
            "punctuation_share": 1 / 14,
            "symbol_share": 1 / 14,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.uniform(-2, 2, size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)) / 1.5
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 1.5**2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_per_partition_sums_yield_global_ridge_solution(model, training):
    features = model.features(
        compute_text_statistics([text or "" for text, _ in training])
    )
    residuals = np.array([label for _, label in training]) - features @ model.weights
    np.testing.assert_allclose(features.T @ residuals, 0.05 * model.weights, atol=1e-8)


def test_isotonic_regression_pools_decreasing_rates_by_weight():
    knots, rates = fit_isotonic_regression(
        np.arange(5.0), np.array([0, 0.6, 0.8, 0.2, 1]), np.array([1, 1, 1, 2, 1])
    )
    assert (knots.tolist(), rates.tolist()) == (
        [0, 2.25, 4],
        pytest.approx([0, 0.45, 1]),
    )


def test_classifies_held_out_texts(spark, model):
    held_out = generate_labelled_texts(random.Random(1), 200)
    scores = evaluate_on_texts(
        spark, model.score("text"), [text for text, _ in held_out]
    )
    assert [int(score >= 0.5) for score in scores] == [label for _, label in held_out]


def test_score_uses_full_text_not_just_prefix(spark, model):
    prefix = generate_prose(random.Random(2), 1000)
    clean_score, junk_score = evaluate_on_texts(
        spark, model.score("text"), [prefix, prefix + "ka " * 500_000]
    )
    assert junk_score < 0.5 <= clean_score


def test_scores_edge_case_and_duplicate_texts(spark, model):
    scores = evaluate_on_texts(spark, model.score("text"), EDGE_CASE_TEXTS * 2)
    assert scores[:3] == [0.0] * 3 and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert evaluate_on_texts(spark, model.score("text"), []) == []


def test_empty_training_set_gives_neutral_score_to_non_empty_text(spark):
    assert evaluate_on_texts(spark, fit(spark, []).score("text"), ["kalo", ""]) == [
        0.5,
        0.0,
    ]
