"""Helpers for streaming Parquet files from a landing directory."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.scratch import scratch_scope
from tickerloom.sources.files import Folder
from tickerloom.tables import TableSpec


def read_landing_stream(
    spark: SparkSession,
    landing: str,
    table: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a landing directory or glob as a stream with the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(landing)


def run_available_now(
    stream_df: DataFrame,
    checkpoint: str,
    apply_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    ``apply_batch`` receives each micro-batch and a unique batch name. After a restart, Spark
    replays the unfinished batch under the same name, so the callback must be idempotent.
    Any scratch tables it creates are removed when it returns.
    """
    checkpoint_dir = Folder(stream_df.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so prefix the stream ID, which also changes.
        stream_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        with scratch_scope():
            apply_batch(batch_df, f"{stream_id}#{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
