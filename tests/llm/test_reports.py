"""Test the reports on the sample corpus against reference SQL or held-out labels."""

from __future__ import annotations

import zlib

import pytest

from tests.comparison import assert_matches_sql
from tickerloom.llm import queries, stated_results
from tickerloom.llm.tables import read_corpus_table


@pytest.mark.parametrize(
    ("query", "sql", "unstated"),
    [
        (
            queries.document_licenses,
            stated_results.LICENSE_PHRASES,
            ["labels", "score"],
        ),
        (queries.benchmark_contamination, stated_results.BENCHMARK_CONTAMINATION, []),
        (queries.duplicate_components, stated_results.DUPLICATE_COMPONENTS, []),
    ],
    ids=["licenses", "contamination", "duplicates"],
)
def test_matches_reference_sql(spark, sample_dir, query, sql, unstated):
    assert_matches_sql(query(spark, sample_dir).drop(*unstated), sql, sample_dir)


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "fold", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (4, 2), 0.99),
        (queries.document_toxicity, "labels", "toxic", "predicted", (5, 0), 0.95),
        (queries.document_quality, "labels", "quality", "predicted", (3, 1), 0.98),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, table, truth, prediction, fold, accuracy
):
    rows = query(spark, sample_dir).collect()
    labels_by_doc_id = dict(
        read_corpus_table(spark, sample_dir, table).select("doc_id", truth).collect()
    )
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row.score <= 1
    is_correct = [
        row[prediction] == labels_by_doc_id[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels_by_doc_id
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_tokenization_matches_sentencepiece_for_all_documents(spark, sample_dir):
    valid_count_df = queries.tokenized_documents(spark, sample_dir).selectExpr(
        "count_if(parity AND round_trip AND n_tokens = size(ids))"
    )
    assert (
        valid_count_df.first()[0]
        == read_corpus_table(spark, sample_dir, "documents").count()
    )
