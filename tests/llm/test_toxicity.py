"""Test maximal segment search against brute force, and toxicity scoring on synthetic texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    with_conflicting_columns,
    words,
)
from tickerloom.llm.calibration import GumbelDistribution, fit_gumbel_distribution
from tickerloom.llm.segments import maximal_segments
from tickerloom.llm.toxicity import fit_toxicity_model

TOXIC_WORDS = ("blarg", "frumple", "zoggy", "dreck")


def brute_force_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = itertools.combinations(range(start, end + 1), 2)
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=None
    )
    if best is None or (total := sum(scores[best[0] : best[1]])) <= 0:
        return []
    return [
        *brute_force_segments(scores, start, best[0]),
        (*best, total),
        *brute_force_segments(scores, best[1], end),
    ]


def text(rng, size, toxic_count=0):
    tokens = words(rng, size)
    for toxic_word in rng.choices(TOXIC_WORDS, k=toxic_count):
        tokens.insert(rng.randrange(size), toxic_word)
    return " ".join(tokens)


def fit(spark, labelled):
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", enumerate(label for _, label in labelled)
    )
    return fit_toxicity_model(
        documents(spark, (text for text, _ in labelled)),
        with_conflicting_columns(labels_df),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled = [
        (text(rng, rng.randint(20, 300), 4 * label), label)
        for label in [0] * 300 + [1] * 40
    ]
    near_duplicates = [
        (f"{labelled[-1][0]} quixote windmill {n}", 1) for n in range(100)
    ]
    invalid_examples = [(text(rng, 20, 9), label) for label in (None, 7) * 20]
    return fit(
        spark,
        [
            *labelled,
            *near_duplicates,
            *invalid_examples,
            *((edge_case, 0) for edge_case in EDGE_CASE_TEXTS),
        ],
    )


@given(st.lists(st.integers(-5, 5), max_size=16))
@settings(deadline=None, database=None, max_examples=500)
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores)) == brute_force_segments(
        scores, 0, len(scores)
    )


def test_gumbel_fit_recovers_parameters_despite_label_noise():
    rng = np.random.default_rng(0)
    scores = rng.uniform(0, 15, 20_000)
    lengths = rng.integers(10, 5000, 20_000)
    labels = rng.random(20_000) < GumbelDistribution(0.7, -2.0).probability(
        scores, lengths
    )
    distribution = fit_gumbel_distribution(
        scores, lengths, labels ^ (rng.random(20_000) < 0.005)
    )
    assert (distribution.slope, distribution.log_k) == pytest.approx(
        (0.7, -2.0), abs=0.1
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(1)
    labels = [0, 1] * 100
    results = evaluate_on_texts(
        spark,
        model.assess("text"),
        [text(rng, rng.randint(20, 200), 4 * label) for label in labels],
    )
    assert [int(row.score >= 0.5) for row in results] == labels


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    passages = [
        "Blarg kalo frumple dreck, ZOGGY dreck",
        "zoggy blarg frumples dreck blarg",
    ]
    long_text = " ".join(
        [text(rng, 100_000), passages[0], text(rng, 100_000), passages[1]]
    )
    (result,) = evaluate_on_texts(spark, model.assess("text"), [long_text])
    assert [
        long_text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert result.score >= max(passage.score for passage in result.passages)


def test_benign_words_in_near_duplicate_toxic_texts_score_zero(spark, model):
    assert evaluate_on_texts(
        spark, model.assess("text"), ["quixote windmill " * 5]
    ) == [(0.0, [])]


def test_edge_case_and_duplicate_texts_score_zero(spark, model):
    assert evaluate_on_texts(spark, model.assess("text"), EDGE_CASE_TEXTS * 2) == [
        (0.0, [])
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert evaluate_on_texts(spark, model.assess("text"), []) == []


@pytest.mark.parametrize(
    "labelled", [[], [("blarg", 1), ("blarg blarg", 1), (None, 1)]]
)
def test_scores_zero_when_training_set_lacks_a_class(spark, labelled):
    assert evaluate_on_texts(spark, fit(spark, labelled).assess("text"), ["blarg"]) == [
        (0.0, [])
    ]
