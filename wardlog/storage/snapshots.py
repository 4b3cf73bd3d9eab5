"""Numbered snapshot directories that become visible to readers only once committed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardlog.cluster import files
from wardlog.cluster.files import ManagedDirectory

_SNAPSHOT_PREFIX = "snapshot="
_COMMIT_MARKER = "_SEALED"
_FAN_OUT = 100


class SnapshotStore:
    """A sequence of snapshots under ``path``. Supports one writer at a time.

    Long sequences can be nested under ``levels`` directory levels with a fan-out of 100, so that
    finding the latest snapshot takes only a few small directory listings.
    """

    def __init__(self, spark: SparkSession, path: str, levels: int = 0):
        self._spark = spark
        self._path = path
        self._levels = levels
        self._written: list[ManagedDirectory] = []

    def latest(self, before: int | None = None) -> str | None:
        """Return the path of the latest committed snapshot, optionally among those numbered below ``before``."""
        return next(self.complete(before), None)

    def in_force(self) -> str:
        """Return the active directory for reads and appends: the latest snapshot, or the initial one if none."""
        return self.latest() or f"{self._path}/{_SNAPSHOT_PREFIX}initial"

    def complete(self, before: int | None = None) -> Iterator[str]:
        """Yield the paths of committed snapshots, newest first."""
        for snapshot_id, path in self._started(self._path, self._levels):
            in_range = before is None or snapshot_id < before
            if in_range and files.exists(self._spark, f"{path}/{_COMMIT_MARKER}"):
                yield path

    @contextmanager
    def writing(self, snapshot_id: int | None = None) -> Iterator[str]:
        """Yield the directory of a new snapshot, and commit it if the block succeeds."""
        if snapshot_id is None:
            snapshot_id = (
                next(
                    (
                        existing_id
                        for existing_id, _ in self._started(self._path, self._levels)
                    ),
                    0,
                )
                + 1
            )
        parent_dirs = (
            f"{snapshot_id // _FAN_OUT**level:012d}"
            for level in range(self._levels, 0, -1)
        )
        snapshot_dir = ManagedDirectory(
            self._spark,
            "/".join([self._path, *parent_dirs]),
            f"{_SNAPSHOT_PREFIX}{snapshot_id:012d}",
        )
        yield snapshot_dir.path
        files.touch(self._spark, f"{snapshot_dir.path}/{_COMMIT_MARKER}")
        self._written.append(snapshot_dir)

    def prune(self, keep: int = 2) -> None:
        """Delete the snapshots written by this instance, except the latest ``keep``."""
        while len(self._written) > keep:
            self._written.pop(0).remove()

    def _started(self, directory: str, levels: int) -> Iterator[tuple[int, str]]:
        """Yield each snapshot's ID and path, committed or not, newest first. Directories are listed lazily."""
        for name in reversed(files.child_names(self._spark, directory)):
            snapshot_id = name.removeprefix(_SNAPSHOT_PREFIX).partition("-")[0]
            if levels:
                yield from self._started(f"{directory}/{name}", levels - 1)
            elif snapshot_id.isdigit():
                yield int(snapshot_id), f"{directory}/{name}"
