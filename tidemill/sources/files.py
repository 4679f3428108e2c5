"""Lightweight file operations on any file system that Spark supports: local, HDFS or an object store.

Used only for metadata and housekeeping. Table data is always read and written by Spark tasks.
"""

from __future__ import annotations

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def can_open(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        try:
            fs.open(hadoop_path).close()
        except Py4JJavaError:
            return False
        return True

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().toString() if matches else None

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Fail if `path` already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fail if `target` already exists."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}.")

    def copy_folder(self, source: str, target: str) -> None:
        """Atomically copy a small directory, such as a streaming checkpoint, to a new path."""
        temp_path = f"{target}.draft-{uuid4().hex}"
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        if not copy(*self._locate(source), *self._locate(temp_path), False, self._conf):
            raise OSError(f"Could not copy {source} to {target}.")
        self.move(temp_path, target)

    def remove(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"Could not remove {path}.")
