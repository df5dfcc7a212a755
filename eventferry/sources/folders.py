"""Atomic folder writes on shared storage.

Every durable write in the library goes to a hidden staging folder and is then renamed into place.
A folder's existence is therefore its commit marker: retries skip completed work, and readers never
see partial output. Nothing is overwritten, and a job deletes only the working folders it created.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventferry.jvm import hadoop_path

GENERATION_PREFIX = "generation-"
VISIBLE_GLOB = "[^_.]*"


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        return [status.getPath().getName() for status in self._glob(VISIBLE_GLOB)]

    def find(self, pattern: str) -> list[Folder]:
        """Return the entries that match a glob pattern."""
        return [
            Folder(self.spark, status.getPath().toString())
            for status in self._glob(pattern)
        ]

    def count(self, pattern: str = VISIBLE_GLOB) -> int:
        """Count the entries that match a glob pattern without fetching each one from the JVM."""
        return len(self._glob(pattern))

    def size_in_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def write_once(self, write_fn: Callable[[Folder], None]) -> bool:
        """Atomically write this path with ``write_fn`` unless it exists. Return whether it was written."""
        if self.exists():
            return False
        file_system, path = self._resolve()
        staging = (
            Folder(self.spark, path.getParent().toString())
            / "_incoming"
            / uuid.uuid4().hex
        )
        write_fn(staging)
        if self.exists() or not file_system.rename(staging._resolve()[1], path):
            raise OSError(f"could not publish {self.path}; is another job writing it?")
        return True

    def store_once(self, compute_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the DataFrame stored at this path, computing and writing it first if it does not exist."""
        self.write_once(lambda staging: compute_df().write.parquet(staging.path))
        return self.spark.read.parquet(self.path)

    def store_json_once(self, compute_value: Callable[[], Any]) -> Any:
        """Like :meth:`store_once`, but for a small JSON-serializable value."""
        self.write_once(
            lambda staging: (staging / "value.json").write_json(compute_value())
        )
        return (self / "value.json").read_json()

    def move_to(self, target: Folder) -> None:
        file_system, path = target._resolve()
        file_system.mkdirs(path.getParent())
        if target.exists() or not file_system.rename(self._resolve()[1], path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_json(self, value: Any) -> None:
        """Write a small value to a new JSON file at this path."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def current_generation(self) -> Folder | None:
        """Return the latest committed generation (a version of this folder's contents), if any."""
        generations = self._glob(f"{GENERATION_PREFIX}*")
        return self / generations[-1].getPath().getName() if generations else None

    def add_generation(self, write_fn: Callable[[Folder], None]) -> Folder:
        """Commit and return a new generation. If ``write_fn`` fails, the previous one remains current."""
        generation = (
            self
            / f"{GENERATION_PREFIX}{generation_number(self.current_generation()) + 1:08d}"
        )
        if not generation.write_once(write_fn):
            raise OSError(f"another job has just written {generation.path}")
        return generation

    def any_generation_holds(self, name: str) -> bool:
        return self.count(f"{GENERATION_PREFIX}*/{name}") > 0

    def _glob(self, pattern: str) -> Sequence[Any]:
        """Return Hadoop ``FileStatus`` objects for the matching entries, sorted by path."""
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or ()

    def _resolve(self) -> tuple[Any, Any]:
        return hadoop_path(self.spark, self.path)


def generation_number(generation: Folder | None) -> int:
    """Return the 1-based generation number, or 0 for ``None``."""
    return int(generation.name.removeprefix(GENERATION_PREFIX)) if generation else 0


class RollingFolder(Folder):
    """A folder for data that a stream replaces in every micro-batch, such as its state.

    Retains the latest ``keep`` generations. Only generations written by this instance are deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 1):
        super().__init__(spark, path)
        self._keep = keep
        self._written: list[Folder] = []

    def add_generation(self, write_fn: Callable[[Folder], None]) -> Folder:
        self._written.append(super().add_generation(write_fn))
        if len(self._written) > self._keep:
            file_system, path = self._written.pop(0)._resolve()
            file_system.delete(path, True)
        return self._written[-1]


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder):
        file_system, path = (parent / f"eventferry-{uuid.uuid4().hex}")._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        super().__init__(parent.spark, file_system.makeQualified(path).toString())
        self._made = file_system, path

    def remove(self) -> None:
        file_system, path = self._made
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)
