"""Test the separator scan on synthetic token files with known document lengths."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import with_conflicting_columns
from tickerloom.llm import token_counts
from tickerloom.llm.token_counts import count_tokens, list_token_files

SEPARATOR_ID = 2
# Two consecutive decoys contain the separator's bytes, but not aligned to a token boundary.
DECOY_ID = 0x0200


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 10**6)]
)
def test_counts_documents_spanning_blocks_and_sections(
    spark, tmp_path, monkeypatch, many_partitions, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "_SECTION_BLOCKS", 4)
    rng = random.Random(0)
    file_specs = {
        "mixed": ([0, 6, 0, 0, 100, *(rng.randrange(15) for _ in range(30))], 0),
        "with a tail": ([3, 3], 40),
        "only a tail": ([], 14),
        "empty": ([], 0),
    }
    expected = []
    for file_name, (lengths, tail_length) in file_specs.items():
        tokens = []
        for doc_index, length in enumerate(
            [*lengths, *[tail_length] * bool(tail_length)]
        ):
            terminated = doc_index < len(lengths)
            expected.append((file_name, doc_index, len(tokens), length, terminated))
            tokens += [DECOY_ID] * length + [SEPARATOR_ID] * terminated
        (tmp_path / file_name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\2" * bool(tail_length)
        )
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_ID, dtype, block_tokens
    )
    assert_rows_equal(
        counts_df.selectExpr("substring_index(path, '/', -1)", *counts_df.columns[1:]),
        expected,
    )


def test_handles_null_duplicate_and_empty_file_listings(spark, tmp_path):
    path = tmp_path / "tokens"
    path.write_bytes(np.array([5, 5, SEPARATOR_ID], "<u2").tobytes())
    rows = [(str(path), 6), (str(path), 6), (None, 6), ("missing", None)]
    listing_df = with_conflicting_columns(
        create_df(spark, "path string, size bigint", rows)
    ).drop("length")
    files_df = listing_df.withColumnRenamed("size", "length")
    assert_rows_equal(
        count_tokens(files_df, SEPARATOR_ID), [(str(path), 0, 0, 2, True)]
    )
    assert_rows_equal(count_tokens(files_df.limit(0), SEPARATOR_ID), [])
