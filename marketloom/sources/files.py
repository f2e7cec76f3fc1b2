"""Minimal file operations for any file system that Spark supports."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._hadoop_path).isFile()

    def as_pattern(self) -> str:
        """Return a glob pattern that matches only this path."""
        parent, separator, name = self._literal().rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def names(self, pattern: str) -> list[str]:
        """Return the names of entries matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def folders_with(self, name: str) -> list[str]:
        """Return the names of subdirectories that contain an entry called `name`."""
        return [
            status.getPath().getParent().getName()
            for status in self._matches(f"*/{name}")
        ]

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, resized or rewritten."""
        summary = self._system.getContentSummary(self._hadoop_path)
        modified_at = self._system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = Location(
            self.spark, f"{self.path}.{uuid4().hex}.draft"
        )._hadoop_path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = ManagedFolder(self, prefix)
        self._system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def _literal(self) -> str:
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def _matches(self, pattern: str) -> list:
        return (
            self._system.globStatus(
                Location(self.spark, f"{self._literal()}/{pattern}")._hadoop_path
            )
            or []
        )


class ManagedFolder(Location):
    """A new, uniquely named subdirectory. Only these directories can be deleted, and only by their creator."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)
