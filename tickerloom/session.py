"""SparkSession helpers and configuration. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Spark configuration used by the CLI.
SETTINGS = {
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session_builder() -> SparkSession.Builder:
    """Create a builder with ``SETTINGS``. The master and sizing are left to the deployment."""
    return SparkSession.builder.appName("tickerloom").config(map=SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session with the same config plus ``overrides``, isolated from other queries."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(key, None) != str(value):
            session.conf.set(key, value)
    return session
