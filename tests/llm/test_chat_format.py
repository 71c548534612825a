"""Tests for building training examples from conversations. All turns are synthetic."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import with_conflicting_columns
from tickerloom.llm.chat_format import ChatTemplate, expand_replies, loss_masked_text

SHORT = ChatTemplate("<a>", "<b>", "<c>", reserved=())


def turns(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def test_each_reply_yields_example_with_history_and_loss_mask(spark):
    turns_df = turns(
        spark,
        [(1, n, role, "😀" * n) for n, role in reversed(list(enumerate("uauau")))],
    )
    first_text = "<a>u<b><c><a>a<b>😀<c>"
    second_text = first_text + "<a>u<b>😀😀<c><a>a<b>😀😀😀<c>"
    assert_rows_equal(
        expand_replies(turns_df, SHORT, "a"),
        [(1, 2, first_text, 17, 18), (1, 4, second_text, 40, 43)],
    )
    with_turn_end_df = expand_replies(
        turns_df, SHORT, "a", train_turn_end=True, keep_unanswered=True
    )
    assert_rows_equal(
        with_turn_end_df.select("n_turns", loss_masked_text()),
        [(2, "😀<c>"), (4, "😀😀😀<c>"), (5, "")],
    )


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    template = ChatTemplate()
    fragments = ["", "\\", "\n", "$1", "<", "<|tu", "/s>", "<\\/s>", *template.controls]
    texts = sorted(
        {"".join(triple) for triple in itertools.product(fragments, repeat=3)}
    )
    rows = [
        row
        for n, t in enumerate(texts)
        for row in ((n, 0, t, t), (n, 1, "assistant", t))
    ]
    examples_df = expand_replies(turns(spark, rows)).select(
        "conv_id",
        "text",
        template.read_turns("text"),
        template.unescape(loss_masked_text()),
    )
    actual = examples_df.collect()
    assert len(actual) == len(texts)
    for conv_id, formatted, parsed_turns, reply in actual:
        text = texts[conv_id]
        assert (parsed_turns, reply) == ([(text, text), ("assistant", text)], text)
        assert list(map(formatted.count, template.controls)) == [2, 2, 2, 0, 0, 0, 0]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "a", long_text),
        (None, 1, "a", "z"),
        (None, 1, "a", "y"),
        *[(None, 0, None, None)] * 2,
    ]
    examples_df = expand_replies(
        turns(spark, [*rows, (2, 0, "u", "unanswered")]), SHORT, "a"
    )
    assert_rows_equal(
        examples_df.select("conv_id", "n_turns", loss_masked_text()),
        [(None, 3, "y"), (None, 4, "z"), (None, 5, long_text)],
    )
    parsed_turns = (
        examples_df.filter("n_turns = 5").select(SHORT.read_turns("text")).first()[0]
    )
    assert parsed_turns == [
        ("", ""),
        ("", ""),
        ("a", "y"),
        ("a", "z"),
        ("a", long_text),
    ]
    assert_rows_equal(expand_replies(turns(spark, [])), [])


def test_long_conversation_expands_across_partitions_without_python_udfs(spark):
    turns_df = turns(spark, [(1, n, "ua"[n % 2], f"{n:03}") for n in range(641)])
    examples_df = expand_replies(turns_df, SHORT, "a", keep_unanswered=True)
    expected_replies = [(n + 1, 13 * (n + 1), f"{n:03}") for n in range(1, 641, 2)]
    result_df = examples_df.select("n_turns", F.length("text"), loss_masked_text())
    assert_rows_equal(result_df, [*expected_replies, (641, 13 * 641, "")])
    assert (
        max(
            count
            for _, count in examples_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 120
    )
    assert "Python" not in examples_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "markers", [("#", "<b>", "<c>"), ("<\\a>", "<b>", "<c>"), ("##", "<b>", "<c>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
