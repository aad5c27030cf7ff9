"""Helpers for managing small metadata files on the file system where Spark writes tables."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, such as local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def has(self, name: str) -> bool:
        """Check whether a child path exists."""
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the child paths that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the names of the child paths that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path_type(self.path)).getLength()

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path_type(self.path))

    def move(self, name: str, target_path: str) -> None:
        """Move a child path to `target_path`, which must not already exist."""
        target = self._path_type(target_path)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"another writer has created {target_path}")

    def remove(self, name: str) -> None:
        """Recursively delete a child path. Callers should only delete paths they created."""
        self._files.delete(self._child(name), True)

    def create_json(self, name: str, content: dict) -> None:
        """Write a small JSON file atomically via a temporary file. The target must not already exist."""
        temp_name = f"{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder and yield its name. It is deleted only if the block succeeds."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        yield name
        self.remove(name)
