"""Read tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``, as a single file or a directory of files.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; ``benchmark`` has ``item_id`` and ``text``; and ``conversations`` has ``conv_id``,
    ``turn``, ``role`` and ``text``.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
