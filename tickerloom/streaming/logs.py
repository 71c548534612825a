"""Aggregate job logs into hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.session import SHUFFLE_PARTITIONS, clone_session
from tickerloom.sources.store import Store
from tickerloom.streaming.landing import run_available_now, read_landing_stream
from tickerloom.tables import APP_LOGS, HOURLY_LOG_COUNT


def compute_hourly_counts(logs_df: DataFrame) -> DataFrame:
    """Count lines, warnings and errors per clock hour and action, for batch or streaming input."""
    level = F.col("level")
    return (
        logs_df.filter(F.col("ts").isNotNull())
        .withColumn("hour_start", F.window("ts", "1 hour")["start"])
        .groupBy("hour_start", "action")
        .agg(
            F.count("*").alias("log_lines"),
            F.count_if(level == "WARN").alias("warnings"),
            F.count_if(level == "ERROR").alias("errors"),
        )
    )


def stream_hourly_counts(
    store: Store,
    landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Aggregate the log files that have arrived since the last run into ``hourly_log_count``.

    There is no watermark, so late data is always counted; the state grows by one small row per
    hour and action. Each batch upserts totals for the affected hours rather than increments, so
    replaying a batch does not double count.

    Every shuffle partition writes a state file in every batch. On a large cluster, set a much lower
    ``state_partitions`` on the first run; the stream then runs in a separate Spark session.
    """

    def apply_batch(totals_df: DataFrame, _batch: str) -> None:
        store.upsert(HOURLY_LOG_COUNT, totals_df)

    store.create(HOURLY_LOG_COUNT)
    spark = store.spark
    if state_partitions is not None:
        spark = clone_session(spark, {SHUFFLE_PARTITIONS: state_partitions})
    counts_df = compute_hourly_counts(
        read_landing_stream(spark, landing, APP_LOGS, files_per_batch)
    )
    run_available_now(counts_df, checkpoint, apply_batch, output_mode="update")
