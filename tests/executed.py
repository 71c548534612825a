"""Capture the physical plans and shuffle metrics of a code block from a per-test event log."""

from __future__ import annotations

import io
import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ExecutionMetrics:
    """Plans and shuffle metrics, populated when the ``executed`` block exits.

    Attributes:
        plans: Physical plan of every action, including writes, keyed by job description.
        shuffle_reads: Number of shuffle records read by each task, keyed by stage ID.
    """

    plans: dict[str, list[str]] = field(default_factory=lambda: defaultdict(list))
    shuffle_reads: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )

    @property
    def all_plans(self) -> list[str]:
        return [plan for plans in self.plans.values() for plan in plans]

    def read(self, lines: Iterator[bytes]) -> None:
        for line in lines:
            event_type = line[: line.index(b",")]
            if event_type.endswith(b'SQLExecutionStart"'):
                event = json.loads(line)
                self.plans[event["description"]].append(
                    event["physicalPlanDescription"]
                )
            elif event_type.endswith(b'TaskEnd"') and "Task Metrics" in (
                event := json.loads(line)
            ):
                shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                self.shuffle_reads[event["Stage ID"]].append(
                    shuffle_metrics["Total Records Read"]
                )


@contextmanager
def executed(spark: SparkSession, log_dir: Path) -> Iterator[ExecutionMetrics]:
    """Record Spark events only within the block, since a full session's event log is very large."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        spark_context.getConf().set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.listenerBus().addToEventLogQueue(listener)
    metrics = ExecutionMetrics()
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty(120_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    with pa.input_stream(log_dir / "events.zstd", "zstd") as event_log:
        metrics.read(io.BufferedReader(event_log))
