"""Publish any number of tables and exports atomically.

A *release* writes each output to a new directory `<root>/<name>/<release>`, then creates the empty commit marker
`<root>/_releases/<release>`. Readers ignore a directory until its marker exists. Creating the marker is atomic on any
file system or object store, so a job killed at any point leaves either all the old data or all the new data visible.
Published data is never moved or deleted, so in-flight reads of the old data can finish.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from carelens.sources.storage import list_children, locate, touch

# A release name is a sequence number followed by a random suffix.
RELEASE_PATTERN = "[0-9]" * 10 + "-" + "[0-9a-f]" * 12


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published one of a release's outputs while the release was being written."""


def list_committed_releases(spark: SparkSession, root: str) -> set[str]:
    """Return the names of the committed releases. The names sort chronologically."""
    return set(list_children(spark, f"{root}/_releases", RELEASE_PATTERN))


def list_published_folders(
    spark: SparkSession, root: str, name: str, releases: Collection[str] | None = None
) -> list[str]:
    """Return the directories that committed releases have written for an output, oldest first."""
    releases = list_committed_releases(spark, root) if releases is None else releases
    written_releases = (
        list_children(spark, f"{root}/{name}", RELEASE_PATTERN) if releases else []
    )
    return [
        f"{root}/{name}/{release}"
        for release in written_releases
        if release in releases
    ]


class Release:
    """An atomic write of outputs under `root`. As a context manager, it commits on success and rolls back on error.

    It also rolls back if another job has concurrently published one of the same outputs, which would cause lost updates
    or duplicate rows. This optimistic check catches a slow run that finishes after the next one, but it is not a lock:
    two simultaneous commits can both succeed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = root
        self._drafts = {}
        self._earlier = list_committed_releases(spark, root)
        latest_sequence = max(self._earlier, default="0").partition("-")[0]
        self._name = f"{int(latest_sequence) + 1:010}-{uuid.uuid4().hex[:12]}"

    def draft(self, name: str) -> str:
        """Add an output to this release and return the directory to write it to."""
        return self._drafts.setdefault(name, f"{self._root}/{name}/{self._name}")

    def commit(self) -> None:
        concurrent_releases = (
            list_committed_releases(self.spark, self._root) - self._earlier
        )
        if conflicts := [
            name
            for name in self._drafts
            if list_published_folders(self.spark, self._root, name, concurrent_releases)
        ]:
            self.discard()
            raise ConcurrentPublishError(
                f"Another job has published {sorted(conflicts)} in {self._root}. Run this one again."
            )
        touch(self.spark, f"{self._root}/_releases/{self._name}")

    def discard(self) -> None:
        """Delete the directories written by this release."""
        for folder in self._drafts.values():
            file_system, path = locate(self.spark, folder)
            file_system.delete(path, True)

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, failure: type[BaseException] | None, *_: object) -> None:
        if failure:
            self.discard()
        else:
            self.commit()
