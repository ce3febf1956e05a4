"""File and directory operations on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

from fwdlake.errors import InvalidInputError


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    @property
    def scanned_uri(self) -> str:
        """The percent-encoded URI, as Spark reports it in `_metadata.file_path`."""
        return Location(self.spark, self.uri)._hadoop_path.toUri().toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    @property
    def escaped(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def require_existing(self) -> None:
        if not self.exists():
            raise InvalidInputError(f"{self} does not exist")

    def require_new(self) -> None:
        if self.exists():
            raise InvalidInputError(f"{self} already exists")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        entries = self._fs.listStatus(
            self._hadoop_path, jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        # Fetch all paths as one string: a JVM round trip per name would take far longer than the listing itself.
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in paths.split("\0") if path)

    def starts_with(self, magic: bytes) -> bool:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return all(stream.read() == byte for byte in magic)

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        self.require_existing()
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        target.require_new()
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self} to {target}")

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a path in a new hidden staging subdirectory, which is deleted on exit with any remaining contents."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir / "data"
        finally:
            staging_dir.remove_own()

    def remove_own(self) -> None:
        """Recursively delete this directory. Use only on directories that the caller created in the current run."""
        self._fs.delete(self._hadoop_path, True)
