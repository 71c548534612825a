"""Tests comparing winnowing with brute-force n-gram matching on synthetic data."""

from __future__ import annotations

import random
import re

import pytest

from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tickerloom.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEM = "One two three four five six seven eight nine ten eleven"


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def brute_force_contamination(text, items, window):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    tokens, matched_positions, matched_ids = tokenize(text), set(), set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_tokens), window)
        ngrams = {
            item_tokens[start : start + size]
            for start in range(len(item_tokens) - size + 1)
        } - {()}
        for start in range(len(tokens)):
            if tokens[start : start + size] in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    starts, ends = (
        sorted(
            pos + (step > 0)
            for pos in matched_positions
            if pos + step not in matched_positions
        )
        for step in (-1, 1)
    )
    return (
        len(tokens),
        len(matched_positions),
        sorted(matched_ids),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize("window", [10, 3])
def test_finds_all_shared_ngrams_despite_frequent_hash_ties(
    spark, many_partitions, window
):
    rng = random.Random(window)

    def generate_text(size):
        return rng.choice([" ", ", ", "\n"]).join(
            rng.choices("aAbcéÉ", [9, 9, 18, 1, 1, 1], k=size)
        )

    items = list(
        enumerate(
            [
                *map(generate_text, [*range(4, 12), 40, 60]),
                "É",
                "c é",
                "a c b",
                None,
                "?",
            ]
        )
    )
    texts = [
        *(generate_text(rng.randrange(60)) for _ in range(200)),
        "a " * 300,
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), window
    )
    assert_rows_equal(
        result_df,
        [
            (n, *brute_force_contamination(text, items, window))
            for n, text in enumerate(texts)
        ],
    )


def test_handles_null_and_duplicate_ids_long_texts_and_near_misses(spark):
    long_text = generate_prose(random.Random(0), 200_000)
    n_words = len(long_text.split())
    clean_rows = [(1, BENCHMARK_ITEM.replace("ten", "tan")), (None, "clean"), (3, None)]
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, "anonymous"),
        (2, long_text + BENCHMARK_ITEM[4:]),
        *clean_rows,
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    benchmark_df = benchmark(
        spark, [(7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM.upper()), (None, "anonymous")]
    )
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df),
        [
            *[(1, 11, 11, [7], [(0, 11)])] * 2,
            (None, 1, 1, [], [(0, 1)]),
            (2, n_words + 10, 10, [7], [(n_words, n_words + 10)]),
            (1, 11, 0, [], []),
            (None, 1, 0, [], []),
            (3, 0, 0, [], []),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert_rows_equal(
        find_contamination(documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])),
        [(0, 11, 0, [], [])],
    )
    assert_rows_equal(
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ),
        [],
    )
