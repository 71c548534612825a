"""Fault injection: crash a job after it writes rows but before it commits them."""

from __future__ import annotations

from collections.abc import Callable
from unittest import mock

from pyspark.errors import StreamingQueryException

from tickerloom.sources.files import Folder


class SimulatedCrashError(Exception):
    """Simulates a crash of the entire application."""


def run_with_commit_limit(max_commits: int, job: Callable[[], object]) -> bool:
    """Run the job, crashing it if it exceeds ``max_commits``. Return whether it completed."""
    original_publish = Folder.publish_text
    published_names = []

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if len(published_names) == max_commits:
            raise SimulatedCrashError("stopped by the test")
        published_names.append(name)
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_crash):
        try:
            job()
        except (SimulatedCrashError, StreamingQueryException) as error:
            if "stopped by the test" not in str(error):
                raise
            return False
    return True
