"""Versioned output folders with atomic publishing.

Spark's overwrite mode deletes the old output before the new one exists. Here each result is written
to its own subfolder and becomes visible only once an empty commit marker is created, so a job that
fails midway leaves the previous result intact. Earlier versions are retained.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid.storage.filesystem import SharedPath
from tastegrid.storage.scratch import new_scratch_path, write_table

MARKERS_DIR = "_published"
FULL = "full"
_VERSION_NAME_PATTERN = re.compile(r"\d{10}-\w+-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """Metadata for one published version."""

    number: int
    kind: str
    path: str


class OutputFolder:
    """A single-writer folder of numbered versions. Uses a scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")
        self._own: list[str] = []

    def child(self, name: str) -> "OutputFolder":
        """Return an independently versioned subfolder."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first, excluding uncommitted writes."""
        versions = []
        for name in SharedPath(self.spark, f"{self.path}/{MARKERS_DIR}").names():
            number, kind, _ = name.split("-")
            versions.append(Version(int(number), kind, f"{self.path}/{name}"))
        return versions

    def unfinished(self) -> list[str]:
        """Return the paths of uncommitted writes."""
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch, SharedPath(self.spark, self.path).names()
        )
        published_paths = {version.path for version in self.versions()}
        return sorted({f"{self.path}/{name}" for name in names} - published_paths)

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def current_path(self) -> str:
        """Return the path of the latest version, or raise ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return latest.path

    @contextmanager
    def publishing(self, number: int | None = None, kind: str = FULL) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block exits without error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        SharedPath(self.spark, f"{self.path}/{MARKERS_DIR}/{name}").touch()
        self._own.append(name)

    def withdraw_own(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions published by this instance."""
        while len(self._own) > keep:
            name = self._own.pop(0)
            for path in (f"{self.path}/{MARKERS_DIR}/{name}", f"{self.path}/{name}"):
                SharedPath(self.spark, path).remove()

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version and return a DataFrame that reads it back."""
        with self.publishing() as path:
            return write_table(df, path)
