"""Predefined reports on a corpus directory's ``documents`` table, with one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.jaccard_join import find_near_duplicate_groups
from tickerloom.llm.language_id import fit_language_model
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.piece_codec import PieceCodec
from tickerloom.llm.quality import fit_quality_model
from tickerloom.llm.samples import in_fold
from tickerloom.llm.tables import read_corpus_table
from tickerloom.llm.toxicity import fit_toxicity_model


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids, with reference-library parity and round-trip checks."""
    encoded = PieceCodec.from_file(model_path).encode_verified("text")
    return _flatten_with_doc_id(
        read_corpus_table(spark, data_dir, "documents"), encoded
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "parity",
        "round_trip",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_language_model(documents.filter(~held_out))
    return _flatten_with_doc_id(documents, model.identify("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document: ``base_labels`` covers names, and ``labels`` adds notices."""
    documents = read_corpus_table(spark, data_dir, "documents")

    def join_distinct_labels(*label_cols: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*label_cols))), ",")

    return _flatten_with_doc_id(documents, scan_licenses("text")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        join_distinct_labels("phrases.label").alias("base_labels"),
        join_distinct_labels("phrases.label", "notices.label").alias("labels"),
        "score",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the 80% of ``labels`` not ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _flatten_with_doc_id(
        documents, fit_toxicity_model(documents, labels).assess("text")
    ).select(*_verdict(held_out), F.size("passages").cast("bigint").alias("n_passages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the two thirds of ``labels`` not ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = fit_quality_model(documents, labels).score("text")
    return documents.select("doc_id", score.alias("score")).select(*_verdict(held_out))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by ``benchmark`` 10-grams, and the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def _flatten_with_doc_id(documents: DataFrame, struct_col: Column) -> DataFrame:
    return documents.select("doc_id", struct_col.alias("found")).select(
        "doc_id", "found.*"
    )


def _verdict(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
