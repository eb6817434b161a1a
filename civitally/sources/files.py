"""Folder operations on any file system that Spark supports (HDFS, an object store or a local disk)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Supports listing and writing, but not deletion."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def fresh(self, prefix: str) -> "OwnFolder":
        """Return a subfolder with a unique name."""
        return OwnFolder(self.spark, self.path_of(f"{prefix}-{uuid.uuid4().hex}"))

    def __contains__(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path_of(name)))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        return sorted(status.getPath().getName() for status in self._statuses())

    def modified_at(self, name: str) -> float | None:
        """Return the entry's modification time in seconds on the file system's clock, or None if it doesn't exist."""
        path = self._hadoop_path(self.path_of(name))
        if not self._file_system.exists(path):
            return None
        return self._file_system.getFileStatus(path).getModificationTime() / 1000

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._hadoop_path(self.path_of(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        stream = self._file_system.create(self._hadoop_path(self.path_of(name)), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def _statuses(self) -> list:
        path = self._hadoop_path(self.path)
        return (
            list(self._file_system.listStatus(path))
            if self._file_system.exists(path)
            else []
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, _HADOOP_PATH_CLASS)(path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


class OwnFolder(Folder):
    """A folder returned by ``Folder.fresh`` in the current run. The library never deletes any other folder."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path(self.path), True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self.remove()
            raise

    def rename_to(self, target: Folder) -> bool:
        """Atomically rename this folder to ``target``. Return False if the target already exists."""
        source = self._hadoop_path(self.path)
        destination = self._hadoop_path(target.path)
        if self._file_system.exists(destination) or not self._file_system.rename(
            source, destination
        ):
            return False
        # If the target was created concurrently, the rename reports success but moves the source inside it.
        return source.getName() not in target.names()
