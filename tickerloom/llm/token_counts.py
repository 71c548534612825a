"""Count tokens per document in flat, separator-delimited token files that have no index.

Files are split into blocks that are scanned independently. A document may start in any earlier
block, so a prefix scan gives each block the number of preceding separators and the offset of the
last one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.llm.workers import ship_library
from tickerloom.scratch import materialize
from tickerloom.session import get_shuffle_partitions

# The prefix scan has two levels, so that no task holds all the blocks of a huge file.
_SECTION_BLOCKS = 4096


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a directory or glob without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Spark path to a PyArrow filesystem and a path within it."""
    uri = f"file:{path}" if path.startswith("/") else re.sub(r"^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return the start offset and token count of each document in the files.

    Each separator ends a document, so consecutive separators produce one with 0 tokens. Tokens
    after a file's last separator form a document that is not ``terminated``, and a trailing partial
    token is ignored. Files and documents may be any size. Empty files and rows with a null path or
    length produce no documents. Duplicate paths are counted once, and other columns are ignored.

    Args:
        files: Each file's ``path`` and ``length``. Paths must be readable by PyArrow on executors.
        separator: The end-of-document token id, which is excluded from the counts.
        dtype: The NumPy dtype of a token, such as ``<u2`` or ``<u4``.
        block_tokens: Number of tokens a task holds in memory at once.

    Returns:
        ``path``, the document index ``doc_no`` and token offset ``start`` (both zero-based within
        the file), ``n_tokens`` and ``terminated``.
    """
    blocks = materialize(
        _find_separators(
            _blocks(files, np.dtype(dtype), block_tokens), separator, dtype
        )
    )
    blocks_with_prefix = blocks.join(_add_prefix_counts(blocks), ["path", "block"])

    # Treat end of file as an implicit separator that ends the last document.
    is_last_block = (F.col("block") + 1) * block_tokens >= F.col("file_tokens")
    eof_offset = F.when(is_last_block, F.array("file_tokens")).otherwise(F.array())
    documents = blocks_with_prefix.select(
        "*", F.posexplode(F.concat("ends", eof_offset)).alias("place", "end")
    )
    start = F.coalesce(F.get("ends", F.col("place") - 1), "last_end", F.lit(-1)) + 1
    return documents.select(
        "path",
        (F.col("earlier") + F.col("place")).alias("doc_no"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("file_tokens")).alias("terminated"),
    ).filter("terminated OR n_tokens > 0")


def _blocks(files: DataFrame, token_dtype: np.dtype, block_tokens: int) -> DataFrame:
    file_sizes = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(F.expr(f"max(length) div {token_dtype.itemsize}").alias("file_tokens"))
    )
    block_indices = F.sequence(
        F.lit(0), F.expr(f"(file_tokens - 1) div {block_tokens}")
    )
    block_start = F.col("block") * block_tokens
    # An explicit count stops AQE from coalescing these partitions, whose rows are tiny but costly.
    num_partitions = get_shuffle_partitions(files.sparkSession)
    return (
        file_sizes.filter("file_tokens > 0")
        .withColumn("block", F.explode(block_indices))
        .withColumns(
            {
                "first": block_start,
                "stop": F.least(block_start + block_tokens, "file_tokens"),
            }
        )
        .repartition(num_partitions, "path", "block")
    )


def _find_separators(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """Add an ``ends`` column with the token offsets of each block's separators within its file."""
    token_bytes = np.dtype(dtype).itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                filesystem, path = resolve_filesystem(block["path"])
                n_tokens = block["stop"] - block["first"]
                with filesystem.open_input_file(path) as file:
                    content = file.read_at(
                        n_tokens * token_bytes, block["first"] * token_bytes
                    )
                offsets = np.flatnonzero(
                    np.frombuffer(content, dtype, n_tokens) == separator
                )
                yield batch[row_index : row_index + 1].append_column(
                    "ends", pa.array([offsets + block["first"]], pa.list_(pa.int64()))
                )

    ship_library()
    return blocks.mapInArrow(
        scan_blocks, f"{blocks.schema.toDDL()}, ends array<bigint>"
    )


def _add_prefix_counts(blocks: DataFrame) -> DataFrame:
    """Return each block's count of ``earlier`` separators in its file and the last one's offset."""
    block_stats = blocks.select(
        "path",
        "block",
        F.expr(f"block div {_SECTION_BLOCKS}").alias("section"),
        F.size("ends").alias("found"),
        F.array_max("ends").alias("last"),
    )
    section_stats = block_stats.groupBy("path", "section").agg(
        F.sum("found").alias("found"), F.max("last").alias("last")
    )

    def aggregate_preceding(order_col: str, *partition_cols: str) -> list:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            F.coalesce(F.sum("found").over(window), F.lit(0)).alias(
                f"found_before_{order_col}"
            ),
            F.max("last").over(window).alias(f"last_before_{order_col}"),
        ]

    block_prefixes = block_stats.select(
        "path", "section", "block", *aggregate_preceding("block", "path", "section")
    )
    section_prefixes = section_stats.select(
        "path", "section", *aggregate_preceding("section", "path")
    )
    return block_prefixes.join(section_prefixes, ["path", "section"]).select(
        "path",
        "block",
        (F.col("found_before_block") + F.col("found_before_section")).alias("earlier"),
        F.greatest("last_before_block", "last_before_section").alias("last_end"),
    )
