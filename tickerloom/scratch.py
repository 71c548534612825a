"""Scratch storage for intermediate results that must survive executor loss.

Results are written under ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar(
    "scratch folders of the innermost scope"
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique shared folder that is deleted when its scope or the application exits."""
    folder = Folder(
        spark, f"{get_checkpoint_root(spark)}/tickerloom-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    _scoped_folders.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates lineage and gives downstream joins accurate size statistics, so Spark
    broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    # Dictionary encoding costs more time than it saves for a table that is read once or twice.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.release()


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC so that executors can delete the shuffle files of completed steps.

    Spark cleans them up once their plans are garbage collected, but only forces a GC every
    30 minutes.
    """
    spark._jvm.System.gc()
