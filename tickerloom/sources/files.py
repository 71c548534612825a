"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()
        self._made_here = False

    def _child(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists, or the folder itself if no name is given."""
        return self._fs.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it atomically with ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temp file. Never overwrites an existing file."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it exists."""
        if self.has():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._child())
        self._fs.deleteOnExit(self._child())
        self._made_here = True

    def release(self) -> None:
        """Delete the folder now, but only if this instance created it with ``create_temporary``."""
        if self._made_here:
            self._fs.delete(self._child(), True)
            self._fs.cancelDeleteOnExit(self._child())
            self._made_here = False
