"""Filter and tokenize a corpus, dropping toxic, low-quality, duplicate and contaminated documents.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the ``labels`` and ``benchmark`` tables. The four filter stages preserve the input schema,
regardless of column names. Empty input produces empty output. Null or empty text passes the
toxicity filter and is dropped by the quality filter. Duplicate rows are collapsed during
deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.jaccard_join import drop_near_duplicates
from tickerloom.llm.piece_codec import PieceCodec
from tickerloom.llm.quality import fit_quality_model
from tickerloom.llm.tables import read_corpus_table
from tickerloom.llm.toxicity import fit_toxicity_model
from tickerloom.scratch import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labeled documents and keep rows scoring below 0.5."""
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.assess("text")["score"] < 0.5)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labeled documents and keep rows scoring at least 0.5."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= 0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``parity`` and ``round_trip`` checks, and ``n_tokens``."""
    encoded_df = docs.select(
        "doc_id", PieceCodec.from_file().encode_verified("text").alias("encoded")
    )
    return encoded_df.select(
        "doc_id", "encoded.*", F.size("encoded.ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by
    the next stage, so executor loss never recomputes a completed stage. A stage's temporary tables
    are deleted as soon as it finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        checkpoint_path = f"{scratch_folder(spark, stage_name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
