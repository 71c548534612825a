"""Tests for the suffix automaton (against brute force) and license detection on synthetic texts."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, evaluate_on_texts
from tickerloom.llm.license_templates import TEMPLATES
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.suffix_automaton import SuffixAutomaton


@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=4),
    st.text("abcd", max_size=25),
)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), start=1
    ):
        matching_suffixes = [
            text[i:end] for i in range(end) if any(text[i:end] in s for s in sequences)
        ]
        assert length == max(map(len, matching_suffixes), default=0)
        assert sorted(automaton.ends[state]) == [
            (sequence_id, position)
            for sequence_id, sequence in enumerate(sequences)
            for position in range(len(sequence) + 1)
            if matching_suffixes and sequence[:position].endswith(matching_suffixes[0])
        ]
        full_match_ids = [
            n for n, sequence in enumerate(sequences) if text[:end].endswith(sequence)
        ]
        assert sorted(automaton.completed(state, length)) == full_match_ids


def test_each_template_matches_only_its_own_label(spark):
    results = evaluate_on_texts(
        spark, scan_licenses("text"), [f"xx {text.upper()} yy" for _, text in TEMPLATES]
    )
    for row, (label, text) in zip(results, TEMPLATES):
        assert [(n.label, n.coverage, n.start) for n in row.notices] == [
            (label, 1.0, 3)
        ]
        assert (row.score, row.notices[0].end) == (1.0, 3 + len(text.rstrip(".")))


def test_chains_only_in_order_matches_within_max_gap(spark):
    templates = [("own", "a b c d e f g h i j")]
    texts = [
        "a b c d X f g h i j",
        "a b c d e X X f g h i j",
        "a b c d e X X X f g h i j",
        "f g h i j a b c d e",
        "a b X d e X g h X j",
        "a b c d e a b c d e",
    ]
    results = evaluate_on_texts(
        spark, scan_licenses("text", templates, max_gap=2), texts
    )
    assert [row.score for row in results] == [0.9, 1.0, 0.5, 0.5, 0.0, 0.5]
    assert [row.notices for row in results] == [
        [("own", 0.9, 0, 19, 0, 10)],
        [("own", 1.0, 0, 23, 0, 10)],
        *[[]] * 4,
    ]


def test_finds_all_phrase_occurrences_in_long_text(spark):
    body = generate_prose(random.Random(0), 200_000)
    n_body_words = len(body.split())
    texts = [
        f"MIT-License mit license {body} lesser General\nPublic_License",
        "the mit",
        "license submit license",
    ]
    long_text_result, *other_results = evaluate_on_texts(
        spark, scan_licenses("text"), texts
    )
    assert long_text_result.phrases == [
        ("mit", 0),
        ("mit", 2),
        ("gpl", n_body_words + 5),
    ]
    assert long_text_result.n_words == n_body_words + 8
    assert [row.phrases for row in other_results] == [[], []]


def test_edge_case_and_duplicate_texts_have_no_matches(spark):
    results = evaluate_on_texts(spark, scan_licenses("text"), EDGE_CASE_TEXTS * 2)
    assert results == [
        (n_words, [], [], 0.0) for n_words in (0, 0, 0, 0, 2, 1, 1, 1, 2) * 2
    ]
    assert evaluate_on_texts(spark, scan_licenses("text"), []) == []
