"""Fold assignment and size-limited sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName

_HASH_BUCKETS = 2**53


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across runs and retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a uniform sample of at most ``limit`` labelled documents.

    The join key is ``doc_id``. Null ids and labels other than 0 and 1 are dropped, and an id with
    several labels takes the maximum. Only the sampled labels are broadcast, so the documents are
    scanned but not shuffled.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    # Downsample first so the final sort sees about twice the limit, regardless of partition count.
    sampled_labels = (
        valid_labels.filter(
            hash_uniform("doc_id") < 2 * limit / max(valid_labels.count(), 1)
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(hash_uniform("doc_id"))
        .limit(limit)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
