"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        directory, separator, _ = self.path.rstrip("/").rpartition("/")
        return Location(self.spark, directory + separator or ".")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def signature(self) -> list:
        """Return the path, file count, total size and modification time, to detect added or rewritten files."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return [self.path, summary.getFileCount(), summary.getLength(), modified_at]

    def read_json(self) -> dict:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: dict) -> None:
        """Write a small JSON document via a temporary file and rename, so readers never see a partial write."""
        temp_file = self.parent / f"_pending-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(
                json.dumps(document, indent=2, sort_keys=True, default=str).encode()
            )
        finally:
            stream.close()
        temp_file.move_to(self.vacated())

    def move_to(self, target: Location) -> None:
        if not target.parent.exists():
            self._file_system.mkdirs(target.parent._hadoop_path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def vacated(self, backup: Location | None = None) -> Location:
        """Move any existing content to ``backup`` (by default under the parent's :meth:`archive`) and return self."""
        if self.exists():
            self.move_to(backup or self.parent.archive() / self.name)
        return self

    def archive(self) -> Location:
        """Return a timestamped archive path under ``_superseded``, which Spark's readers skip."""
        return self / SUPERSEDED / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchLocation(Location):
    """A randomly named temporary directory owned by this process. The library never deletes any other location."""

    def __init__(self, parent: Location, prefix: str = ""):
        super().__init__(parent.spark, (parent / f"{prefix}{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
