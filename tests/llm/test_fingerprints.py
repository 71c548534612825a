"""Tests for feature selection (against brute force) and similarity digests of synthetic texts."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    evaluate_on_texts,
)
from tickerloom.llm import fingerprints
from tickerloom.llm.fingerprints import (
    MIN_POPULARITY,
    WINDOW_BYTES,
    fit_fingerprinter,
    digest_similarity,
)

RNG = random.Random(0)
TEXTS = [generate_prose(RNG, size) for size in (3000, 3000, 3000, 30_000)]


@pytest.fixture(scope="module")
def digest(spark):
    return fit_fingerprinter(documents(spark, [*TEXTS, *EDGE_CASE_TEXTS])).digest


def compute_similarities(spark, digest, pairs, **options):
    pairs_df = create_df(spark, "a string, b string", pairs).coalesce(1)
    return [
        row[0]
        for row in pairs_df.select(
            digest_similarity(digest("a"), digest("b"), **options)
        ).collect()
    ]


def test_rolling_entropy_matches_brute_force():
    data = (TEXTS[0][:300] + "=" * 50).encode() + bytes(range(60))
    for start, actual in enumerate(
        fingerprints._compute_entropy_classes(np.frombuffer(data, np.uint8))
    ):
        probabilities = [
            n / WINDOW_BYTES
            for n in Counter(data[start : start + WINDOW_BYTES]).values()
        ]
        expected = -1000 * sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
        assert -0.01 < expected - actual < 1.01


def test_selects_windows_meeting_min_popularity():
    ranks = np.random.default_rng(0).integers(50, size=600)
    windows = range(WINDOW_BYTES, 600 - WINDOW_BYTES)
    neighborhoods = (
        [w for w in windows if 0 <= w - start < WINDOW_BYTES] for start in range(600)
    )
    popularity = Counter(
        min(neighbors, key=ranks.__getitem__)
        for neighbors in neighborhoods
        if neighbors
    )
    expected = sorted(
        window for window, count in popularity.items() if count >= MIN_POPULARITY
    )
    assert (
        fingerprints._select_popular_windows(ranks, np.array(windows)).tolist()
        == expected
    )


def test_similarity_is_symmetric_and_estimates_overlap(spark, digest):
    text, other_text = TEXTS[:2]
    overlaps = (1, 0.75, 0.5, 0.25, 0)
    edited_texts = [
        other_text[: round(len(text) * (1 - overlap))]
        + text[: round(len(text) * overlap)]
        for overlap in overlaps
    ]
    pairs = [(text, edited_text) for edited_text in edited_texts]
    similarities = compute_similarities(
        spark, digest, [*pairs, *(pair[::-1] for pair in pairs)]
    )
    assert similarities[:5] == similarities[5:] == pytest.approx(overlaps, abs=0.08)


def test_containment_detects_suffix_of_long_text(spark, digest):
    pairs = [(TEXTS[0], TEXTS[3] + TEXTS[0]), (TEXTS[0], TEXTS[3])]
    assert compute_similarities(
        spark, digest, pairs, containment=True
    ) == pytest.approx([1, 0], abs=0.12)


def test_digest_depends_only_on_input_text(spark, digest):
    texts = [*EDGE_CASE_TEXTS, TEXTS[0][:31], TEXTS[0][:32], TEXTS[0][:33], *TEXTS]
    digests = evaluate_on_texts(spark, digest("text"), texts)
    assert evaluate_on_texts(spark, digest("text"), texts[::-1]) == digests[::-1]
    assert digests[:2] == ["", ""] and len(set(digests)) == len(texts) - 1
    assert [len(base64.b64decode(encoded)) for encoded in digests[2:12]] == [256] * 10


def test_similarity_of_empty_and_short_texts(spark, digest):
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("a", "b"), ("a", TEXTS[3])]
    assert compute_similarities(spark, digest, pairs) == [1.0, 0.0, 1.0, 0.0, 0.0]


def test_fit_on_empty_corpus_produces_usable_digests(spark):
    digest = fit_fingerprinter(documents(spark, [])).digest
    assert (
        compute_similarities(spark, digest, [(TEXTS[0], TEXTS[0] + " and more")])[0]
        > 0.95
    )
    assert evaluate_on_texts(spark, digest("text"), []) == []
