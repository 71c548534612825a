"""Test word splitting against reference regexes, plus text batching and sampling."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerloom.llm.samples import sample_labelled_texts
from tickerloom.llm.words import alphanumerics, letters, non_spaces, split_words
from tickerloom.llm.workers import map_texts, pieces

TEXTS_STRATEGY = st.lists(
    st.text("abAB éÉ.1\0\n 😀", max_size=30), min_size=1, max_size=5
)


def lower_ascii(word):
    return word.encode().lower()


@pytest.mark.parametrize(
    ("alphabet", "pattern", "fold"),
    [
        (non_spaces, r"[^\x20\x09-\x0D]+", lower_ascii),
        (alphanumerics, r"[0-9A-Za-z\x80-\U0010ffff]+", lower_ascii),
        (letters, r"[^\W\d_]+", str.lower),
    ],
)
@given(texts=TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_and_hashes_case_insensitively(
    alphabet, pattern, fold, texts
):
    result = split_words(texts, alphabet())
    matches = [match for text in texts for match in re.finditer(pattern, text)]
    assert result.counts.tolist() == [len(re.findall(pattern, text)) for text in texts]
    assert list(zip(result.starts, result.starts + result.lengths)) == [
        m.span() for m in matches
    ]
    hash_word_pairs = set(zip(result.hashes, (fold(match[0]) for match in matches)))
    assert (
        len(hash_word_pairs)
        == len(set(result.hashes))
        == len({word for _, word in hash_word_pairs})
    )


def test_shingles_are_order_sensitive_and_independent_of_adjacent_texts():
    texts = ["a b c", "", "a b", "a b c d a b c", "b a", "a b"]
    shingle_sets = [
        set(shingles) for shingles in split_words(texts, non_spaces()).shingle_sets(3)
    ]
    assert list(map(len, shingle_sets)) == [1, 0, 1, 4, 1, 1]
    assert (
        shingle_sets[0] < shingle_sets[3]
        and shingle_sets[2] == shingle_sets[5] != shingle_sets[4]
    )


def test_batches_are_bounded_and_never_split_a_text():
    texts = ["x" * 30, None, "y" * 4, "z" * 4, "", "w" * 4]
    assert list(pieces(pa.array(texts), 5)) == [
        ["x" * 30],
        ["", "yyyy", "zzzz"],
        ["", "wwww"],
    ]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    invalid_utf8_col = F.lit(b"a\xffb").cast("string")
    assert (
        spark.range(1).select(map_texts(invalid_utf8_col, list, "string")).first()[0]
        == "a�b"
    )


def test_labelled_sample_is_bounded_uniform_and_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 3 AS mark"
    )
    sample, repartitioned_sample = (
        sorted(
            sample_labelled_texts(
                df, df.repartition(num_partitions), "mark", 100
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert sample == repartitioned_sample and len(sample) == 100
    assert all(int(row.text) % 3 == row.label < 2 for row in sample)
    assert 30 < sum(int(row.text) < 1000 for row in sample) < 70
