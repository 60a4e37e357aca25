"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path accessible to every executor, on HDFS, an object store or a shared mount."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return SharedPath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """This path as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme, for catalogs and later runs."""
        return SharedPath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def files(self) -> list[SharedPath]:
        """List the files in this directory, non-recursively."""
        return [
            self / entry.getPath().getName()
            for entry in self._entries()
            if entry.isFile()
        ]

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write a small file, creating its directory if needed. New files appear atomically."""
        write_path = (
            SharedPath(self.spark, f"{self.uri}.draft")
            if text and not self.exists()
            else self
        )
        stream = self.file_system.create(write_path.hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if write_path is not self and not self.file_system.rename(
            write_path.hadoop_path, self.hadoop_path
        ):
            raise OSError(f"could not create {self.uri}")

    def _entries(self) -> list[JavaObject]:
        return (
            list(self.file_system.listStatus(self.hadoop_path)) if self.exists() else []
        )
