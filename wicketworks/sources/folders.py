"""Directory operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the file system containing `root`, using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(self._path(root)).toString().rstrip("/")
        self._scheme = self.root.partition(":")[0]
        self.is_mounted = self._scheme == "file"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one `{path,path}` string, since a JVM round trip costs more than listing an entry.
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            path.rpartition("/")[2]
            for path in joined_paths[1:-1].split(f",{self._scheme}:")
            if path
        )

    def create(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a directory. The target path must not exist."""
        self.create(target.rpartition("/")[0])
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary directory under the root and delete it on exit."""
        temp_dir = f"{self.root}/{prefix}-{uuid.uuid4().hex}"
        self.create(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)
