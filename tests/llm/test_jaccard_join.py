"""Tests comparing the Jaccard join with brute-force all-pairs matching on synthetic documents."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tickerloom.llm import jaccard_join, tiles
from tickerloom.llm.components import connected_components
from tickerloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tickerloom.llm.pigeonhole import bands
from tickerloom.llm.words import mix64


def make_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    ) - {()}


def brute_force_similar_pairs(shingle_sets, threshold):
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and (
            jaccard := Fraction(len(left & right), len(left | right))
        ) >= Fraction(threshold):
            yield i, j, float(jaccard)


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst, *_ in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        roots = [min_root if root == max_root else root for root in roots]
    return roots


@pytest.fixture(scope="module")
def texts():
    """Generate duplicate clusters, chains and shared passages, with many pairs at the threshold."""
    rng = random.Random(0)
    passage = words(rng, 60)
    unique_words = [f"w{n}" for n in range(400)]
    word_lists = [
        *(passage + words(rng, rng.randrange(25)) for _ in range(80)),
        *(passage[:n] + ["edit"] + passage[n + 1 :] for n in range(0, 60, 2)),
        *(unique_words[start : start + 49] for start in range(100, 300, 5)),
        *(
            unique_words[:size]
            for size in (1, 4, 5, 6, 8, 9, 19, 20, 24, 32, 39, 40, 64, 79, 80)
        ),
        *(words(rng, rng.randrange(1, 200)) for _ in range(40)),
        *[passage] * 30,
        *(["ab", "CD"] * size for size in (3, 4, 50)),
    ]
    rng.shuffle(word_lists)
    return [
        *(rng.choice(" \t\n").join(word_list) for word_list in word_lists),
        "AB cd " * 9,
        *EDGE_CASE_TEXTS * 2,
        "é",
    ]


@pytest.mark.parametrize(
    "threshold", [*map(Fraction, ["4/5", "1/2", "19/20", "1/5", "1"])]
)
def test_sets_at_threshold_share_signature_regardless_of_costs(threshold):
    rng = np.random.default_rng(0)

    def allocate_signatures(tokens):
        set_bands = bands(len(tokens), threshold)
        return {
            s
            for band in set_bands
            for s in band.allocate(tokens, lambda s: mix64(s) % 3).tolist()
        }

    for _ in range(500):
        n_shared = int(rng.integers(1, 150))
        n_unshared = int(n_shared / threshold) - n_shared
        tokens, offset = rng.integers(
            2**64, size=n_shared + n_unshared, dtype=np.uint64
        ), rng.integers(n_unshared + 1)
        assert allocate_signatures(tokens[: n_shared + offset]) & allocate_signatures(
            tokens[offset:]
        )


def test_allocation_avoids_high_frequency_signatures():
    tokens = mix64(np.arange(100))
    (band,) = bands(100, Fraction(4, 5))
    frequent_signatures = band.filled_subsets(tokens)[:5]
    allocated = band.allocate(
        tokens, lambda signatures: np.isin(signatures, frequent_signatures) * 1000
    )
    assert not np.isin(frequent_signatures, allocated).any()


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.5", 2)])
def test_groups_match_brute_force(
    spark, many_partitions, monkeypatch, texts, threshold, width
):
    monkeypatch.setattr(tiles, "BLOCK_TOKENS", 4000)
    shingle_sets = [make_shingles(text, width) for text in texts]
    roots = find_component_roots(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, threshold)
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), float(threshold), width
    )
    assert_rows_equal(groups_df, zip(itertools.count(), map(len, shingle_sets), roots))


def test_pairs_match_brute_force(spark, monkeypatch, texts):
    monkeypatch.setattr(tiles, "BLOCK_TOKENS", 4000)
    shingle_sets = [make_shingles(text, 5) for text in texts]
    expected = [
        (i, j, jaccard)
        for i, j, jaccard in brute_force_similar_pairs(shingle_sets, "0.8")
        if shingle_sets.index(shingle_sets[i]) == i
        and shingle_sets.index(shingle_sets[j]) in (i, j)
    ]
    assert any(jaccard == 0.8 for *_, jaccard in expected)
    assert_rows_equal(find_similar_pairs(documents(spark, texts)), expected)


def test_near_duplicate_cluster_skips_intra_cluster_comparisons(spark, monkeypatch):
    compared_pairs = []

    def spy_compare_groups(sets_df, pairs_df, *args):
        compared_pairs.extend(pairs_df.collect())
        return tiles.compare_groups(sets_df, pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "compare_groups", spy_compare_groups)
    base_words = words(random.Random(1), 200)
    near_duplicates = (
        " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]])
        for n in range(3000)
    )
    groups_df = find_near_duplicate_groups(documents(spark, near_duplicates))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert not compared_pairs


def test_pages_sharing_template_skip_tile_comparisons(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(jaccard_join, "spanning_links", fail_if_called)
    template = " ".join(words(random.Random(1), 100))
    pages = (template + "".join(f" own{n}x{k}" for k in range(26)) for n in range(1000))
    groups_df = find_near_duplicate_groups(documents(spark, pages))
    assert groups_df.filter("doc_id = component_id").count() == 1000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(words(random.Random(2), 200_000))
    expected = [
        (-3, long_text + " end"),
        (5, "twice"),
        (6, None),
        (7, None),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            "doc_id bigint, text string",
            [*expected, (4, long_text), (5, "twice")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:200]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(60)]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, *edges, (None, 1)])
    )
    assert_rows_equal(
        components_df,
        [
            pair
            for pair in enumerate(find_component_roots(300, edges))
            if pair[0] != pair[1]
        ],
    )
