"""Small metadata files on any Hadoop-compatible file system: local, HDFS or an object store."""

import io
import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from hashlib import sha256
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder of marker files and JSON documents. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(_hadoop_conf(spark))

    def child(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._entry(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read(name))

    def read(self, name: str) -> bytes:
        """Read a file as bytes."""
        with closing(self._files.open(self._entry(name))) as stream:
            return stream.readAllBytes()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file with the same guarantees as ``create``."""
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.child(name)} was created by another writer")

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))


class OwnedFolder(Folder):
    """A new, uniquely named folder. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._hadoop_path(self.path))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path(self.path))


class Journal:
    """An append-only log of versioned JSON entries, where the highest version is current.

    Appends are atomic, so readers see either the old state or the new one, never a partial write.
    Earlier versions remain available.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def length(self) -> int:
        """Return the number of entries, which is also the current version."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(self._name(version))

        # Versions are contiguous, so use exponential search to avoid listing a growing folder.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, version: int) -> Any:
        """Read the entry for a version. Versions start at 1."""
        return self._folder.read_json(self._name(version))

    def current(self) -> Any | None:
        """Return the latest entry, or None if the journal is empty."""
        version = self.length()
        return self.read(version) if version else None

    def append(self, content: Any, after: int | None = None) -> int:
        """Append an entry and return its version.

        Raises:
            FileExistsError: If another writer has already committed version ``after + 1``.
        """
        version = (self.length() if after is None else after) + 1
        self._folder.create_json(self._name(version), content)
        return version

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class DataFiles:
    """The files that Spark would read for a file, a folder or a glob pattern."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        pattern = java_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._files = pattern.getFileSystem(_hadoop_conf(spark))
        self._matches = self._files.globStatus(pattern) or ()

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of the files' paths, sizes and modification times."""
        stats = (
            (str(f.getPath()), f.getLen(), f.getModificationTime())
            for f in self._statuses()
        )
        return sha256(json.dumps(sorted(stats)).encode()).hexdigest()

    def first_lines(self) -> Iterator[tuple[str, bytes]]:
        """Lazily yield each file's path and decompressed first line, including its terminator."""
        for status in self._statuses():
            yield str(status.getPath()), self._first_line(status.getPath())

    def _statuses(self) -> Iterator[JavaObject]:
        for match in self._matches:
            for status in self._files.listStatus(match.getPath()):
                if status.isFile() and not status.getPath().getName().startswith(
                    ("_", ".")
                ):
                    yield status

    def _first_line(self, path: JavaObject) -> bytes:
        factory = java_class(
            self.spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        raw = self._files.open(path)
        codec = factory(_hadoop_conf(self.spark)).getCodec(path)
        buffer = b""
        with closing(raw if codec is None else codec.createInputStream(raw)) as stream:
            while chunk := stream.readNBytes(len(buffer) + io.DEFAULT_BUFFER_SIZE):
                buffer += chunk
                if len(lines := buffer.splitlines(keepends=True)) > 1:
                    return lines[0]
        return buffer


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsc.hadoopConfiguration()
