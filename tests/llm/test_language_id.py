"""Tests for CRF inference (against brute force) and language ID accuracy on synthetic languages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_prose,
    evaluate_on_texts,
    with_conflicting_columns,
)
from tickerloom.llm.crf import forward_backward
from tickerloom.llm.language_id import fit_language_model


def create_examples_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(0)
    rows = [
        (generate_prose(rng, 100, lang), lang)
        for lang in ["aa"] * 40 + ["bb"] * 10 + ["cc"] * 2
    ]
    return [
        *rows,
        *rows[:5],
        (generate_prose(rng, 50), None),
        *((text, "zz") for text in EDGE_CASE_TEXTS[:6]),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(create_examples_df(spark, training_rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3])
    emissions = rng.normal(size=(12, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        weights = np.exp(
            emissions[positions, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, transitions, lengths),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_classifies_unseen_texts_including_rare_language(spark, model):
    rng = random.Random(1)
    expected_langs = list(SYLLABLES) * 30
    predictions = evaluate_on_texts(
        spark,
        model.identify("text"),
        [generate_prose(rng, 5, lang) for lang in expected_langs],
    )
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang for row in predictions] == expected_langs
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_detects_code_switching_at_word_boundaries(spark, model):
    rng = random.Random(2)
    segments = [
        generate_prose(rng, size, lang).strip(" .\n")
        for size, lang in ((8, "aa"), (600, "bb"), (8, "cc"))
    ]
    text = " / ".join(segments)
    (prediction,) = evaluate_on_texts(spark, model.identify("text"), [text])
    assert prediction.lang == "bb"
    assert [(s.lang, text[s.start : s.end]) for s in prediction.spans] == list(
        zip(SYLLABLES, segments)
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_prediction_uses_full_text_without_truncation(spark, model):
    rng = random.Random(3)
    (prediction,) = evaluate_on_texts(
        spark,
        model.identify("text"),
        [generate_prose(rng, 50_000) + generate_prose(rng, 150_000, "bb")],
    )
    assert (prediction.lang, round(prediction.score, 2)) == ("bb", 0.75)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_on_texts(spark, model.identify("text"), EDGE_CASE_TEXTS * 2)
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    assert predictions[:6] == [("und", 0.0, [])] * 6
    assert all(
        row.lang in SYLLABLES and 0 < row.score <= 1
        for row in predictions[6 : len(EDGE_CASE_TEXTS)]
    )
    assert evaluate_on_texts(spark, model.identify("text"), []) == []


def test_model_is_independent_of_row_order(spark, model, training_rows):
    refitted_model = fit_language_model(
        create_examples_df(spark, training_rows[::-1]).repartition(3)
    )
    assert (refitted_model.weights == model.weights).all()


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(create_examples_df(spark, []))
    assert evaluate_on_texts(spark, empty_model.identify("text"), ["kalo mi"]) == [
        ("und", 0.0, [])
    ]
