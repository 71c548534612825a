"""Reader for raw landed text files: one row per file, with the full content in ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources.files import Folder

# The low bits of a file ID hold a path hash, to distinguish files modified in the same second.
_PATH_HASH_BITS = 30


def read_landed_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the text files under ``path`` as ``landed_files`` rows. A missing path yields no rows.

    The file ID is derived from the modification time and path, so it is stable across reads and
    increases when the file is redelivered.
    """
    if Folder(spark, path).has():
        files_df = spark.read.text(
            path, wholetext=True, recursiveFileLookup=True
        ).select("_metadata.file_path", "_metadata.file_modification_time", "value")
    else:
        files_df = spark.createDataFrame(
            [], "file_path string, file_modification_time timestamp, value string"
        )
    modified_at = F.col("file_modification_time")
    path_hash = F.pmod(F.xxhash64("file_path"), F.lit(2**_PATH_HASH_BITS))
    return files_df.select(
        (F.shiftleft(F.unix_seconds(modified_at), _PATH_HASH_BITS) + path_hash).alias(
            "file_id"
        ),
        F.lit(kind).alias("kind"),
        F.col("file_path").alias("file_name"),
        modified_at.cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )


def filter_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    """Filter landed files by kind: ``prices``, ``manual``, ``page`` or ``tickers``."""
    return files_df.filter(F.col("kind") == kind)
