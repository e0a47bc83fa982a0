"""Versioned outputs with atomic commits.

Each write goes to a new numbered subdirectory and is committed by creating a marker file. Readers
use the latest committed version, so a rerun replaces all of a job's outputs atomically and a failed
run leaves the previous outputs readable. Commits do not rely on renames, which makes them safe on
object stores. A single writer is assumed. For external tools, the `_CURRENT` file holds the name
of the latest full (non-delta) version.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from ratewright.storage.files import ManagedDirectory, HadoopPath
from ratewright.storage.scratch import scratch_scope

PUBLISHED_MARKER = "_PUBLISHED"
CURRENT_VERSION_FILE = "_CURRENT"
FULL = "full"


class Version(NamedTuple):
    """A published subdirectory. It supersedes versions numbered `since` or higher and is a delta on earlier ones."""

    number: int
    since: int
    path: str


class VersionedDirectory:
    """A directory of numbered versions in which only published versions are visible to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._own: dict[str, ManagedDirectory] = {}

    def published(self) -> list[Version]:
        """Return all published versions, oldest first."""
        versions = []
        for marker in HadoopPath(
            self._spark, f"{self._path}/v*-*-*/{PUBLISHED_MARKER}"
        ).matches():
            dir_name = marker.split("/")[-2]
            version_number, version_type, _ = dir_name.removeprefix("v").split("-")
            since = (
                0
                if version_type == FULL
                else int(version_type.removeprefix("delta") or version_number)
            )
            versions.append(
                Version(int(version_number), since, f"{self._path}/{dir_name}")
            )
        return sorted(versions)

    def live(self) -> list[Version]:
        """Return the published versions that have not been superseded, oldest first."""
        live_versions: list[Version] = []
        for version in self.published():
            live_versions = [
                *(older for older in live_versions if older.number < version.since),
                version,
            ]
        return live_versions

    def last_number(self) -> int:
        """Return the latest published version number, or -1 if there is none."""
        return max((version.number for version in self.published()), default=-1)

    def current(self) -> str:
        """Return the path of the latest published version."""
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self._path}")
        return versions[-1].path

    @contextmanager
    def publish(
        self, version_number: int | None = None, since: int = 0
    ) -> Iterator[str]:
        """Yield a new empty directory and publish it if the block exits without an error.

        Scratch tables materialized inside the block are released on exit.
        """
        version_number = (
            self.last_number() + 1 if version_number is None else version_number
        )
        version_type = (
            FULL
            if since == 0
            else "delta" if since == version_number else f"delta{since}"
        )
        dir_name = f"v{version_number:08d}-{version_type}-{uuid4().hex[:12]}"
        path = f"{self._path}/{dir_name}"
        self._own[path] = ManagedDirectory(self._spark, path)
        with scratch_scope():
            yield path
        HadoopPath(self._spark, f"{path}/{PUBLISHED_MARKER}").touch()
        if version_type == FULL:
            HadoopPath(self._spark, f"{self._path}/{CURRENT_VERSION_FILE}").write_text(
                dir_name
            )

    def release_except(self, retained_versions: Collection[Version]) -> None:
        """Delete the versions written by this instance, except `retained_versions`. Versions from other runs are kept."""
        for path in self._own.keys() - {version.path for version in retained_versions}:
            self._own.pop(path).remove()
