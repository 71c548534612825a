"""End-to-end pipeline tests on a synthetic corpus with injected defects."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.builders import write_parquet
from tests.comparison import assert_rows_equal
from tests.llm.texts import generate_prose, with_conflicting_columns, words
from tickerloom.llm.piece_codec import PieceCodec
from tickerloom.llm.tables import read_corpus_table
from tickerloom.scratch import materialize


def write_corpus(corpus_dir, documents=(), labels=(), benchmark=()):
    write_parquet(
        corpus_dir / "documents.parquet",
        "doc_id bigint, text string, lang string",
        documents,
    )
    write_parquet(
        corpus_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_parquet(
        corpus_dir / "benchmark.parquet", "item_id bigint, text string", benchmark
    )
    return str(corpus_dir)


@pytest.fixture
def planted():
    """Return (stage expected to drop the text, text) pairs and the single benchmark item."""
    rng = random.Random(0)
    benchmark_item = generate_prose(rng, 30)
    clean_texts = [generate_prose(rng, rng.randint(150, 400)) for _ in range(200)]
    texts_by_stage = {
        None: clean_texts,
        "toxicity": [
            f"{generate_prose(rng, 90)} Blarg frumple blarg. {generate_prose(rng, 90)}"
            for _ in range(40)
        ],
        "quality": [None, "", *(" | ".join(words(rng, 200)) for _ in range(40))],
        "near_duplicates": [
            *clean_texts[:5],
            *(text + "Ka lo." for text in clean_texts[3:9]),
        ],
        "decontamination": [
            generate_prose(rng, 200) + benchmark_item for _ in range(3)
        ],
    }
    return [
        (stage, text) for stage, texts in texts_by_stage.items() for text in texts
    ], benchmark_item


def test_each_stage_drops_only_expected_documents(spark, tmp_path, planted):
    cases, benchmark_item = planted
    rows = [(doc_id, text, None) for doc_id, (_, text) in enumerate(cases)]
    labels = [
        (doc_id, int(s != "quality"), int(s == "toxicity"))
        for doc_id, (s, _) in enumerate(cases)
    ][::2]
    corpus_dir = write_corpus(
        tmp_path, [*rows, rows[20]], [*labels, (1, None, None)], [(1, benchmark_item)]
    )
    docs_df = source_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    expected_ids = set(range(len(cases)))
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == source_df.columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids = {
            doc_id for doc_id in expected_ids if cases[doc_id][0] != stage_name
        }
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids, stage_name
    decoded_df = docs_df.select(
        "doc_id", PieceCodec.from_file().decode("ids"), "parity", "round_trip"
    )
    assert_rows_equal(
        decoded_df, [(doc_id, cases[doc_id][1], True, True) for doc_id in expected_ids]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])
